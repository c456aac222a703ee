"""Tests for the conversation trie against a reference keyed by full turn prefixes. All turns are synthetic."""

import hashlib
import logging
import random
from collections import defaultdict

from roadledger.llm.inputs import read_table
from roadledger.llm.prefix_trie import FORKS_SCHEMA, build_trie, conversation_trie
from roadledger.llm.sequence_hash import SequenceHash
from tests.llm.support import create_df, get_sample_dir, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows) -> dict[int, tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns[conv_id])) for conv_id in turns
    }


def build_reference_trie(rows, forks=()) -> dict[tuple, tuple]:
    """Return the expected row for each trie node, keyed by its turn prefix."""
    originals = group_turns_by_conversation(rows)
    conversations = dict(originals)
    conv_ids_by_prefix = defaultdict(list)
    nodes = {}
    for conv_id, base_id, prefix_length in forks:
        conversations[conv_id] = (
            originals.get(base_id, ())[:prefix_length]
            + originals.get(conv_id, ())[prefix_length:]
        )
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
    children_by_prefix = defaultdict(list)
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, children = conv_ids_by_prefix[prefix], children_by_prefix[prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        n_words = len(prefix[-1][1].encode().split()) if prefix else 0
        n_leaves = sum(child[5] for child in children) or 1
        n_words_saved = (len(conv_ids) - 1) * n_words + sum(
            child[6] for child in children
        )
        parent_id = conv_ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes[prefix] = (
            conv_ids[0],
            len(prefix),
            parent_id,
            len(conv_ids),
            len(children),
            n_leaves,
            n_words_saved,
            digest,
        )
        children_by_prefix[prefix[:-1]].append(nodes[prefix])
    return nodes


def generate_conversations(n_conversations: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (conv_id, 3 * turn, rng.choice("ua"), rng.choice(["hi", "how\tare you"]))
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, 5))
    ]


def assert_trie_equal(actual, expected: dict[tuple, tuple]) -> None:
    assert sorted(row[:8] for row in actual) == sorted(expected.values())


def test_forks_of_edge_case_and_skewed_conversations_match_brute_force(slicing_spark):
    rows = [
        *generate_conversations(60),
        (None, 0, "u", "nobody's"),
        (-3, None, None, None),
        (-3, -5, "u", ""),
    ]
    rows += [
        (70, 1, "u", "b"),
        (70, 1, "u", "a"),
        (70, 1, "u", "a"),
        (70, None, "u", "z"),
    ]
    rows += [
        (71, 0, "ab", "c"),
        (72, 0, "a", "bc"),
        (73, 0, "", ""),
        (74, 0, "u", "é x y"),
    ]
    rows += [
        (conv_id, 0, "u", "long " * 50_000 + "ab"[conv_id % 2])
        for conv_id in (75, 76, 77)
    ]
    rows += [
        (conv_id, turn, "u", f"t {turn % 3}")
        for conv_id in (80, 81)
        for turn in range(300)
    ]
    rows += [(conv_id, 0, "u", "hi") for conv_id in range(100, 3000, 7)]
    forks = [(conv_id, conv_id - conv_id % 10, conv_id % 7) for conv_id in range(60)]
    forks += [(81, 73, 4), (74, 999, 5), (90, 80, 2**40)]

    conversations_df = with_conflicting_columns(
        create_df(slicing_spark, rows, SCHEMA), "depth", "digest", "copy"
    )
    trie = build_trie(conversations_df, create_df(slicing_spark, forks, FORKS_SCHEMA))
    actual = trie.with_end_digests().collect()
    expected = build_reference_trie(rows, forks)
    assert_trie_equal(actual, expected)
    originals = group_turns_by_conversation(rows)
    prefix_by_node = {row[:2]: prefix for prefix, row in expected.items()}
    for row in (row for row in actual if row.depth):
        assert (
            originals[row.source_id][row.source_place - 1]
            == prefix_by_node[row[:2]][-1]
        )


def test_handles_null_and_duplicate_forks(spark):
    forks = [(1, None, 1), (2, 0, None), (3, 0, -2), (4, 2, 1), (4, 0, 2), (None, 0, 1)]
    trie = build_trie(
        create_df(spark, generate_conversations(5), SCHEMA),
        create_df(spark, forks, FORKS_SCHEMA),
    )
    expected = build_reference_trie(
        generate_conversations(5), [(1, None, 1), (4, 0, 2)]
    )
    assert_trie_equal(trie.with_end_digests().collect(), expected)


def test_hash_collision_logs_warning_and_widens_fingerprints(spark, caplog):
    rows = generate_conversations(200)
    with caplog.at_level(logging.WARNING):
        trie = build_trie(
            create_df(spark, rows, SCHEMA), hashing=SequenceHash(1, prime=251)
        )
    assert "collided" in caplog.text
    assert_trie_equal(trie.with_end_digests().collect(), build_reference_trie(rows))


def test_empty_input(spark):
    assert build_trie(create_df(spark, [], SCHEMA)).with_end_digests().collect() == []


def test_job_matches_brute_force_on_sample(spark):
    rows = read_table(spark, get_sample_dir(), "conversations").collect()
    assert_trie_equal(
        conversation_trie(spark, get_sample_dir()).collect(), build_reference_trie(rows)
    )

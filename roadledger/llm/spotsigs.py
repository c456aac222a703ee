"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke 2008), using only Spark built-ins.

A spot signature is a stopword followed by a short chain of content words. Stopwords are frequent
in prose and rare in menus and banners, so the signatures capture a page's main content rather
than its boilerplate. Where no stopword appears for longer than a sentence, as in a language
without a stopword list, content words are used as anchors instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.buckets import (
    rank_by_rarity,
    find_unresolved_members,
    with_component,
)
from roadledger.llm.camps import merge_dissimilar_roots
from roadledger.llm.frames import (
    broadcast_if_small,
    evaluate_once,
    make_temp_column_name,
)
from roadledger.llm.inputs import read_table
from roadledger.llm.stopwords import STOPWORDS
from roadledger.operators.components import connected_components
from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.operators.sieve import should_prefilter, prefilter_rows
from roadledger.session import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_MAX_ARRAY_SIZE = 2**31
_REPRESENTATIVE_NODE_EXPR = "max(struct(unseen / size, node)).node"
# Keep selecting new representatives while at least one of them matches this many sets.
_LARGE_BUCKET_THRESHOLD = 32


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction settings and the minimum Jaccard ``threshold`` for two sets to match.

    A chain takes every ``distance``-th word after an anchor, up to ``chain_length`` words or the
    end of the text, ignoring words in ``anchors`` and ``skipped``. Any other word also acts as an
    anchor if it starts a run of ``bare_run`` words that are in neither set.
    """

    anchors: frozenset[str] = STOPWORDS
    skipped: frozenset[str] = frozenset()
    distance: int = 1
    chain_length: int = 2
    threshold: float = 0.8
    bare_run: int = 16

    def __post_init__(self):
        if min(self.distance, self.chain_length, self.bare_run, len(self.anchors)) < 1:
            raise ValueError("anchors are needed, and a positive distance and lengths")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signature hashes of the full text, extracted in linear time.

        Words are lowercased runs of letters and digits. Each signature depends only on nearby
        words. A short text with no chain and no ``bare_run`` falls back to using every word as an
        anchor, so the set is empty only for null texts and texts without words.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0
        )

        def build_chains(words: Column) -> Column:
            fallback = F.transform(
                words, lambda word, i: self._chain(word, words, i + 1)
            )
            return evaluate_once(
                self._anchored_chains(words),
                lambda anchored: F.when(F.size(anchored) > 0, anchored).otherwise(
                    fallback
                ),
            )

        return F.sort_array(F.array_distinct(evaluate_once(words, build_chains)))

    def partition(self, size: Column) -> Column:
        """Return a set's length partition. Matching sets are in the same or adjacent partitions."""
        ratio = min(self.exact_threshold, Fraction(9, 10))
        lower_bounds = [1]
        while lower_bounds[-1] < _MAX_ARRAY_SIZE:
            lower_bounds.append(math.floor(lower_bounds[-1] / ratio) + 1)
        return F.size(
            F.filter(F.expr(f"array{tuple(lower_bounds)}"), lambda bound: bound <= size)
        )

    def match(self, left: Column, right: Column) -> Column:
        """Check if two sets meet the threshold, skipping the intersection if sizes rule it out."""
        sizes = F.size(left), F.size(right)
        overlap = F.size(F.array_intersect(left, right))
        return self.suffices(F.least(*sizes), *sizes) & self.suffices(overlap, *sizes)

    def suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check if sets of the given sizes match when they share ``overlap`` signatures."""
        numerator, denominator = self.exact_threshold.as_integer_ratio()
        total = left_size.cast("long") + right_size
        return overlap.cast("long") * (numerator + denominator) >= total * numerator

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as the exact fraction used in comparisons."""
        return Fraction(self.threshold).limit_denominator()

    def _anchored_chains(self, words: Column) -> Column:
        stopwords = sorted(self.anchors | self.skipped)
        positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(stopwords), i))
        )

        def build_chain(
            content: Column, pos: Column, n_stopwords_before: Column
        ) -> Column:
            following = pos - n_stopwords_before
            is_valid = following + self.distance <= F.size(content)
            if self.skipped:
                is_valid &= words[pos].isin(sorted(self.anchors))
            return F.when(is_valid, self._chain(words[pos], content, following))

        def build_gap_chains(prev_pos: Column, next_pos: Column) -> Column:
            starts = F.sequence(prev_pos + 1, next_pos - self.bare_run)
            chains = F.transform(starts, lambda i: self._chain(words[i], words, i + 1))
            return F.when(next_pos - prev_pos > self.bare_run, chains)

        def build_all_chains(positions: Column, content: Column) -> Column:
            stopword_chains = F.transform(
                positions, lambda pos, rank: build_chain(content, pos, rank)
            )
            gaps = F.array_prepend(positions, -1), F.array_append(
                positions, F.size(words)
            )
            gap_chains = F.flatten(F.array_compact(F.zip_with(*gaps, build_gap_chains)))
            return F.concat(F.array_compact(stopword_chains), gap_chains)

        content = F.filter(words, lambda word: ~word.isin(stopwords))
        return evaluate_once(
            positions,
            lambda indices: evaluate_once(
                content, lambda terms: build_all_chains(indices, terms)
            ),
        )

    def _chain(self, anchor: Column, words: Column, following: Column) -> Column:
        offsets = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )
        return F.xxhash64(
            anchor, *(F.get(words, following + offset) for offset in offsets)
        )


def encode_signatures(signatures: Column) -> Column:
    """Serialize a signature set to a string that `decode_signatures` can parse."""
    return F.array_join(signatures.cast("array<string>"), ",")


def decode_signatures(encoded: Column) -> Column:
    """Parse a serialized signature set, to compare stored fingerprints without the source text."""
    return F.array_remove(F.split(encoded, ","), "").cast("array<long>")


def fingerprint(signatures: Column) -> Column:
    """Hash a signature set to a hex digest. Equal sets have equal digests."""
    return F.sha2(encode_signatures(signatures), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    total = F.size(left) + F.size(right)
    jaccard = evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (total - overlap),
    )
    return F.when(total == 0, 1.0).otherwise(jaccard)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Fingerprint ``text`` and compare it row by row with each text column in ``other_cols``.

    Adds ``fingerprint`` (the encoded set), ``digest``, ``n_signatures`` and ``length_partition``.
    For each compared column, adds ``<other>_fingerprint``, ``near_<other>`` (the exact Jaccard
    similarity) and ``matches_<other>``. Only sets in the same or adjacent partitions can match.

    Rows are compared independently, without truncation. Null texts and texts without words share
    one fingerprint, with similarity 1 to each other and 0 to any other text. Empty input returns
    an empty result. Other columns are preserved unless an output column has the same name.
    """
    temp_cols = {
        name: f"{make_temp_column_name(df)}{i}"
        for i, name in enumerate(["text", *other_cols])
    }
    signatures_df = df.withColumns(
        {temp_cols[name]: method.signatures(F.col(name)) for name in temp_cols}
    )
    text_sigs = F.col(temp_cols["text"])
    columns = {
        "fingerprint": encode_signatures(text_sigs),
        "digest": fingerprint(text_sigs),
        "n_signatures": F.size(text_sigs),
        "length_partition": method.partition(F.size(text_sigs)),
    }
    for name in other_cols:
        other_sigs = F.col(temp_cols[name])
        columns[f"{name}_fingerprint"] = encode_signatures(other_sigs)
        columns[f"near_{name}"] = jaccard_similarity(text_sigs, other_sigs)
        is_adjacent = (
            F.abs(columns["length_partition"] - method.partition(F.size(other_sigs)))
            <= 1
        )
        columns[f"matches_{name}"] = is_adjacent & method.match(text_sigs, other_sigs)
    return signatures_df.withColumns(columns).drop(*temp_cols.values())


def fingerprint_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Fingerprint every document and group near-duplicates by their spot signatures."""
    docs = read_table(spark, data_dir, "documents")
    return group_by_signatures(docs, SpotSigs(threshold=threshold))


def group_by_signatures(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``n_signatures`` and ``group_id`` for each row.

    ``group_id`` is the lowest id in the row's connected component of matches, with no false
    negatives. Texts are never truncated. A row with a null id or no signatures forms its own group.
    Duplicate rows get the same result. Different texts with the same id each get a row, and may
    cause their groups to merge. Empty input returns an empty result. Other columns are ignored.
    """
    signatures_df = docs.select(
        "doc_id", method.signatures(F.col("text")).alias("signatures")
    )
    signatures_df = materialize(
        signatures_df.withColumns(
            {
                "fingerprint": fingerprint(F.col("signatures")),
                "size": F.size("signatures"),
            }
        )
    )
    is_matchable = F.expr("doc_id IS NOT NULL AND size > 0")
    first_value_aggs = {name: f"first({name})" for name in ("size", "signatures")}
    sets = summarize(
        signatures_df.filter(is_matchable),
        ["fingerprint"],
        node="min(doc_id)",
        **first_value_aggs,
    )
    # Each signature is shuffled with its set's key, so use a compact id instead of the fingerprint.
    sets = materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))
    components = with_component(
        sets.select("fingerprint", "node"), _link_sets(sets, method)
    )
    grouped_df = skew_safe_join(
        signatures_df.filter(is_matchable), components, ["fingerprint"], "inner"
    )
    columns = "doc_id", "fingerprint", "size AS n_signatures"
    singletons_df = signatures_df.filter(~is_matchable).selectExpr(*columns, "doc_id")
    return grouped_df.selectExpr(*columns, "component AS group_id").union(singletons_df)


def _link_sets(sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Return the connected component ``root`` of each ``node`` that has a match.

    Postings that cannot match even the smallest set in their bucket are pruned, which removes
    pages that share only a template. Comparing the rest with their bucket's representative links
    duplicate groups in linear time. Large groups that cannot match each other are then given one
    component label, so only postings outside a bucket's largest component need to be compared with
    the rest of the bucket.
    """

    def explode_signatures(nodes: DataFrame) -> DataFrame:
        return sets.join(broadcast_if_small(nodes), "node").selectExpr(
            "node",
            "root",
            "fingerprint AS version",
            "size",
            "explode(signatures) AS element",
        )

    postings = materialize(_build_inverted_index(sets, method))
    bucket_stats = summarize(
        postings, ["bucket"], other=_REPRESENTATIVE_NODE_EXPR, least_size="min(size)"
    )
    can_match = method.suffices(F.col("unseen"), F.col("size"), F.col("least_size"))
    postings = materialize(
        skew_safe_join(postings, bucket_stats, ["bucket"], "inner").filter(can_match)
    )
    edges = materialize(_matches(postings, sets, method))

    # In shared buckets only the representative's group is linked so far. Repeat for the others.
    postings = postings.drop("other", "least_size")
    roots = materialize(connected_components(edges))
    while not (
        large_buckets := materialize(_find_large_buckets(postings, roots))
    ).isEmpty():
        unlinked = skew_safe_join(
            postings.join(roots, "node", "left_anti"),
            large_buckets,
            ["bucket"],
            "inner",
        )
        new_edges = materialize(_matches(unlinked, sets, method))
        endpoints = new_edges.selectExpr("explode(array(high, low)) AS node")
        if (
            summarize(endpoints, ["node"], n="count(*)")
            .filter(f"n >= {_LARGE_BUCKET_THRESHOLD}")
            .isEmpty()
        ):
            break
        edges = edges.union(new_edges)
        roots = materialize(connected_components(edges))

    merged_roots = merge_dissimilar_roots(
        postings, roots, explode_signatures, float(method.exact_threshold)
    )
    postings = with_component(postings, merged_roots)
    unresolved = materialize(find_unresolved_members(postings))
    right_df = unresolved.selectExpr("bucket", "node AS other", "struct(*) AS theirs")
    pairs = skew_safe_join(
        unresolved.filter("is_outsider"), right_df, ["bucket"], "inner"
    )
    max_overlap = F.least("unseen", "theirs.unseen")
    candidates = pairs.filter("component != theirs.component").filter(
        method.suffices(max_overlap, F.col("size"), F.col("theirs.size"))
    )
    return connected_components(edges.union(_matches(candidates, sets, method)))


def _find_large_buckets(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return buckets with many unlinked postings, with a representative node as ``other``."""
    unlinked = postings.join(roots, "node", "left_anti")
    bucket_stats = summarize(
        unlinked, ["bucket"], other=_REPRESENTATIVE_NODE_EXPR, n="count(*)"
    )
    return bucket_stats.filter(f"n > {_LARGE_BUCKET_THRESHOLD}").drop("n")


def _build_inverted_index(sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Build an inverted index with a posting list (``bucket``) per signature and length partition.

    Uses prefix filtering: a set's signatures are ordered rarest first and indexed only while the
    remainder (``unseen``) could still produce a match. Each set is indexed in its own length
    partition and the next.
    """
    elements = sets.selectExpr("set_id", "explode(signatures) AS element")
    ranked = rank_by_rarity(elements, ["set_id"]).join(
        sets.select("set_id", "node", "size"), "set_id"
    )
    prefixes = ranked.filter(
        method.suffices(F.col("unseen"), F.col("size"), F.col("unseen"))
    )
    buckets = evaluate_once(
        method.partition(F.col("size")),
        lambda partition: F.array(
            F.xxhash64("element", partition), F.xxhash64("element", partition + 1)
        ),
    )
    return prefixes.select("node", "size", "unseen", F.explode(buckets).alias("bucket"))


def _matches(pairs: DataFrame, sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Return the distinct matching pairs of ``node`` and ``other``, as ``high`` > ``low``."""
    ordered_pairs = pairs.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    pairs = ordered_pairs.filter("high > low").distinct()
    if should_prefilter(sets):
        pairs = materialize(pairs)
        sets = prefilter_rows(
            sets, pairs.selectExpr("explode(array(high, low)) AS node")
        ).suspects
    for join_key in ("low", "high"):
        signatures_df = sets.selectExpr(
            f"node AS {join_key}", f"signatures AS {join_key}_set"
        )
        pairs = skew_safe_join(pairs, signatures_df, [join_key], "inner")
    return pairs.filter(method.match(F.col("high_set"), F.col("low_set"))).select(
        "high", "low"
    )

"""Rebucket the members of oversized MinHash buckets by their rarest shingles.

Pages built from one template share many LSH table keys without being near duplicates, and comparing
all pairs would take quadratic time. Prefix filtering (Xiao et al. 2008) separates them without
losing recall: with shingles ordered rarest first, two sets can only be similar if enough shingles
remain in both from their first shared shingle onwards.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.batches import apply_arrow_kernel, to_bytes_list
from roadledger.llm.buckets import rank_by_rarity
from roadledger.llm.minhash import MinHashConfig
from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.session import materialize


def bucket_by_rare_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign buckets so each ``node`` shares a ``bucket`` with every node of similar ``text``.

    Each row also has the number of sets whose prefix contains the bucket's shingle (``n_holders``)
    and the ``smallest`` of them, which needs the least overlap to match any other. Nodes that
    cannot match even that set are pruned, and buckets with identical members are merged.
    """
    # The epsilon covers rounding error and can only add candidates.
    threshold = config.threshold - 1e-9
    remaining, size = F.col("unseen"), F.col("size")
    ranked = rank_by_rarity(
        materialize(explode_shingles(texts, config)), ["node", "version"]
    )
    prefixes = materialize(ranked.filter(remaining >= size * threshold).drop("version"))
    buckets = summarize(
        prefixes,
        ["element"],
        bucket="bit_xor(xxhash64('rare', node))",
        n_holders="count(*)",
        least_size="min(size)",
        smallest="min(struct(size, node)).node",
    )
    members = skew_safe_join(
        prefixes, buckets.filter("n_holders > 1"), ["element"], "inner"
    )
    candidates = members.filter(
        remaining * (1 + threshold) >= (size + F.col("least_size")) * threshold
    )
    return candidates.select("node", "bucket", "n_holders", "smallest").distinct()


def explode_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Explode each distinct row into one row per shingle hash (``element``).

    ``text`` is replaced by its hash (``version``) and its shingle count (``size``).
    """

    def hash_shingles(batch):
        return [
            (config.shingle_hashes(text).view(np.int64),)
            for text in to_bytes_list(batch)
        ]

    hashed = apply_arrow_kernel(
        texts.distinct(), hash_shingles, "hashes array<long>", F.col("text")
    )
    shingle_sets = hashed.selectExpr(
        "* EXCEPT (text)", "hash(text) AS version", "size(hashes) AS size"
    )
    return shingle_sets.selectExpr("* EXCEPT (hashes)", "explode(hashes) AS element")

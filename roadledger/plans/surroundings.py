"""Load the stored rows related to a batch of new records without a full table scan.

Starting from the batch, each step looks up a key in another table. The keys, or ranges that cover
them, are pushed down to the scan, where Parquet Bloom filters, dictionaries and min/max statistics
prune most row groups. Nothing is precomputed, so the rows are always current.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from roadledger.operators.keys import skew_safe_join
from roadledger.policy import Policy
from roadledger.rules.rulebook import NEW, NO_RULES, LookupStep, build_rule_sets
from roadledger.session import materialize
from roadledger.sources.dataset import Dataset
from roadledger.sources.schema import TABLES, get_storage_table, get_key_columns

# Up to this total table size in bytes, a full scan is faster than key lookups. A large batch hits
# most row groups anyway, so the limit scales with batch size, per ``RECORDS_PER_SCAN`` records.
SCAN_BYTES_SETTING = "spark.roadledger.scanBytes"
_SCAN_BYTES = 32 << 20
RECORDS_PER_SCAN = 30_000


def load_related_rows(
    data: Dataset,
    records: DataFrame,
    steps: Sequence[LookupStep],
    added: Mapping[str, DataFrame] = {},
) -> dict[str, DataFrame]:
    """Return, by entity, a superset of the rows reached from ``records`` by the lookup ``steps``.

    ``added`` maps entities to rows that are treated as stored but are not yet in ``data``.
    """

    def union_added_rows(entity: str, df: DataFrame) -> DataFrame:
        return df.unionByName(added[entity]) if entity in added else df

    max_bytes = int(data.spark.conf.get(SCAN_BYTES_SETTING, str(_SCAN_BYTES)))
    is_within_size = partial(
        data.is_at_most, {get_storage_table(step.entity) for step in steps}
    )
    if is_within_size(max_bytes) or is_within_size(
        max_bytes * records.count() // RECORDS_PER_SCAN
    ):
        return {
            step.entity: union_added_rows(step.entity, data[step.entity])
            for step in steps
        }

    related = {NEW: records}
    for entity, source, join_key in steps:
        keys = materialize(related[source].select(*join_key).dropna().distinct())
        candidates = union_added_rows(entity, data.candidates(entity, keys))
        matched = skew_safe_join(candidates, keys, join_key, "left_semi").select(
            candidates.columns
        )
        if entity in related:
            matched = matched.unionByName(
                skew_safe_join(related[entity], keys, join_key, "left_anti")
            )
        related[entity] = materialize(matched)
    return related


def get_admission_lookups(table: str, policy: Policy) -> list[LookupStep]:
    """Return the lookups for the foreign key, uniqueness and business rule checks on ``table``."""
    unique_keys = [[field.name] for field in TABLES[table].fields if field.unique]
    return [
        *(
            LookupStep(parent, NEW, get_key_columns(parent))
            for parent in TABLES[table].parents
        ),
        *(
            LookupStep(table, NEW, key)
            for key in (get_key_columns(table), *unique_keys)
        ),
        *build_rule_sets(policy).get(table, NO_RULES).reads,
    ]

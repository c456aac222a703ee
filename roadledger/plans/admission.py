"""The ordered validation steps applied to the records of any table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from roadledger.functions.text import all_not_null
from roadledger.operators.keys import define, flag_matches, skew_safe_join, union_all
from roadledger.operators.sieve import (
    should_prefilter,
    find_missing_keys,
    prefilter_rows,
    find_duplicate_candidates,
)
from roadledger.plans.contest import ConflictRules
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.quality.constraints import is_invalid, unique_keys
from roadledger.rules.rulebook import NO_RULES, Rule, RuleSet, build_rule_sets
from roadledger.rules.verdicts import (
    IS_STORED,
    IS_PENDING,
    Key,
    accept_pending,
    reject_where,
    reject_duplicates,
)
from roadledger.session import run_concurrently, materialize
from roadledger.sources.entities import EntitySource
from roadledger.sources.schema import TABLES, get_key_columns


@dataclass(frozen=True)
class ParentLookup:
    """A foreign key lookup: each record must match one of ``rows`` on the join keys ``on``."""

    rows: DataFrame
    on: Sequence[str]

    @property
    def has_facts(self) -> bool:
        """Whether the lookup has attribute columns besides the join keys."""
        return len(self.rows.columns) > len(self.on)


@dataclass(frozen=True)
class Admission:
    """Validates records for ``table``. The first check that a record fails determines its status:

    1. INVALID: its values violate a row-level constraint.
    2. ORPHAN: a referenced parent is missing.
    3. Business rules on the record's values, such as AGE or UNDERPAID.
    4. DUPLICATE: an earlier record has the same primary key or unique key.
    5. Business rules on exclusivity and capacity, such as SECOND_DIRECTOR or OVERWEIGHT.

    All other records are ACCEPTED. Rules add diagnostic columns, such as ``load_before``.
    """

    table: str
    parents: Mapping[str, ParentLookup]
    rules: RuleSet
    policy: Policy

    @classmethod
    def against(
        cls,
        source: EntitySource,
        table: str,
        policy: Policy = DEFAULT_POLICY,
        with_rules: bool = True,
    ) -> "Admission":
        """Build a validator for ``table`` that reads parents and reference data from ``source``."""
        rules = build_rule_sets(policy).get(table, NO_RULES) if with_rules else NO_RULES
        parents = {}
        for name in TABLES[table].parents:
            build_lookup = rules.facts.get(name)
            key = get_key_columns(name)
            parents[name] = ParentLookup(
                (
                    build_lookup(source, policy)
                    if build_lookup
                    else source[name].select(key)
                ),
                key,
            )
        return cls(table, parents, rules, policy)

    def screen(self, records_df: DataFrame) -> DataFrame:
        """Apply only the checks that do not depend on other records in the table."""
        df = reject_where(records_df, INVALID=is_invalid(self.table))
        parents_to_join = list(self.parents.values())
        if (
            key_only_parents := [
                parent for parent in parents_to_join if not parent.has_facts
            ]
        ) and should_prefilter(records_df):
            df = _reject_missing_keys(df, key_only_parents)
            parents_to_join = [parent for parent in parents_to_join if parent.has_facts]
        for parent in parents_to_join:
            df = reject_orphans(df, parent)
        return self._apply(self.rules.alone, df)

    def judge(
        self, records_df: DataFrame, stored_df: DataFrame | None = None
    ) -> DataFrame:
        """Assign each record a status, running each check over the batch. ``seq`` must be unique.

        A record that passes the duplicate check keeps its key, even if it later fails on capacity.
        ``stored_df`` holds the table's existing rows, which take precedence for keys and capacity.
        """
        prefiltered = find_duplicate_candidates(
            self._contestants(records_df, stored_df), *self._keys
        )
        df = prefiltered.apply(
            lambda candidates_df: reject_duplicates(
                candidates_df, "DUPLICATE", *self._keys
            )
        )
        for status, key in self.rules.seats.items():
            df = reject_duplicates(df, status, key)
        return accept_pending(self._apply(self.rules.capacity, df)).filter(
            f"NOT {IS_STORED}"
        )

    def judge_constraints(
        self, df: DataFrame, drop_exact_duplicates: bool = False
    ) -> DataFrame:
        """Like ``judge``, but for loading into an empty table without business rules.

        Identical rows share a key, so one search finds both exact duplicates and key conflicts. The
        result reads only materialized tables, and only duplicate candidates are written twice.
        """

        def resolve_duplicates(candidates_df: DataFrame) -> DataFrame:
            records_df = (
                candidates_df.distinct() if drop_exact_duplicates else candidates_df
            )
            return materialize(
                reject_duplicates(records_df, "DUPLICATE", *self._keys), dense=True
            )

        checked_df = materialize(self.screen(df), dense=True)
        return accept_pending(
            find_duplicate_candidates(checked_df, *self._keys).apply(resolve_duplicates)
        )

    def judge_one_by_one(
        self, records_df: DataFrame, stored_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``judge``, but equivalent to inserting the records one at a time in ``seq`` order.

        A rejected record does not reserve its key, so a later one may use it; see `ConflictRules`.
        The result reads only materialized tables.
        """
        constraints = [
            *(("DUPLICATE", key) for key in self._keys),
            *self.rules.seats.items(),
        ]
        if self.rules.capacity is None and len(constraints) == 1:
            return materialize(self.judge(records_df, stored_df), dense=True)
        check_capacity = self.rules.capacity and partial(
            self._apply, self.rules.capacity
        )
        conflict_rules = ConflictRules(
            [key for _, key in constraints], check_capacity, self.rules.rivals
        )
        resolved_df = conflict_rules.settle(
            self._contestants(records_df, stored_df)
        ).filter(f"NOT {IS_STORED}")
        when_clauses = (
            f"WHEN _taken[{index}] THEN '{status}'"
            for index, (status, _) in enumerate(constraints)
        )
        return define(
            resolved_df, status=f"CASE {' '.join(when_clauses)} ELSE status END"
        ).drop("_taken")

    def _contestants(
        self, records_df: DataFrame, stored_df: DataFrame | None
    ) -> DataFrame:
        """Run the row-level checks, add stored rows that may conflict, and apply ``before_keys``."""
        validator = self
        if stored_df is not None and (parent_name := self._grouping_parent(stored_df)):
            # Materialize this lookup because it is read three times.
            lookup = ParentLookup(
                materialize(self.parents[parent_name].rows, dense=True),
                self.parents[parent_name].on,
            )
            validator = replace(self, parents={**self.parents, parent_name: lookup})
        df = materialize(validator.screen(records_df), dense=True)
        if stored_df is not None:
            df = union_all([df, materialize(validator._rivals(stored_df, df))])
        return self._apply(self.rules.before_keys, df)

    @property
    def _keys(self) -> list[Key]:
        return [TABLES[self.table].key, *unique_keys(self.table)]

    def _apply(self, rule: Rule | None, df: DataFrame) -> DataFrame:
        return rule(df, self.policy) if rule else df

    def _rivals(self, stored_df: DataFrame, checked_df: DataFrame) -> DataFrame:
        """Return stored rows that share a unique key, exclusivity key or group with a pending record."""
        pending_df = checked_df.filter(IS_PENDING)
        group_key = self.rules.rivals
        keys = [*self._keys, *self.rules.seats.values()]
        matched_dfs = [
            _filter_matching_keys(stored_df, pending_df, key) for key in keys
        ]
        if parent := self.parents.get(self._grouping_parent(stored_df)):
            parent_keys_df = materialize(
                _filter_matching_keys(parent.rows, pending_df, group_key).select(
                    *parent.on
                )
            )
            matched_dfs.append(
                _filter_matching_keys(stored_df, parent_keys_df, parent.on)
            )
        elif group_key:
            matched_dfs.append(_filter_matching_keys(stored_df, pending_df, group_key))
        conflicts_df = define(
            union_all(matched_dfs).dropDuplicates(["seq"]), status="'STORED'"
        )
        return (
            skew_safe_join(conflicts_df, parent.rows, parent.on)
            if parent
            else conflicts_df
        )

    def _grouping_parent(self, stored_df: DataFrame) -> str | None:
        """Return the parent table that supplies the group key, or None if ``stored_df`` has it."""
        if set(self.rules.rivals) <= set(stored_df.columns):
            return None
        (parent_name,) = self.rules.facts
        return parent_name


def reject_orphans(
    df: DataFrame, parent: ParentLookup, status: str = "ORPHAN"
) -> DataFrame:
    """Join the parent's columns to ``df`` and reject rows with no matching parent."""
    joined_df = skew_safe_join(df, define(parent.rows, _has_parent="true"), parent.on)
    return reject_where(joined_df, **{status: "_has_parent IS NULL"}).drop(
        "_has_parent"
    )


def _reject_missing_keys(df: DataFrame, parents: Sequence[ParentLookup]) -> DataFrame:
    """Reject orphans, checking distinct keys against ``parents`` to avoid shuffling other rows."""

    def find_orphan_keys(index: int) -> DataFrame:
        return find_missing_keys(df, parents[index].rows, parents[index].on)

    def reject_missing(candidates_df: DataFrame) -> DataFrame:
        for key_df in missing_key_dfs:
            flagged_df = flag_matches(
                candidates_df, key_df, key_df.columns, "_is_missing"
            )
            is_orphan = f"_is_missing OR NOT {all_not_null(key_df.columns)}"
            candidates_df = reject_where(flagged_df, ORPHAN=is_orphan).drop(
                "_is_missing"
            )
        return candidates_df

    missing_key_dfs = run_concurrently(
        df.sparkSession, find_orphan_keys, range(len(parents))
    ).values()
    return prefilter_rows(df, *missing_key_dfs).apply(reject_missing)


def _filter_matching_keys(df: DataFrame, lookup_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in ``lookup_df`` (a left semi join)."""
    key_exprs = {f"_key_{index}": sql for index, sql in enumerate(key)}
    key_df = define(lookup_df, **key_exprs).select(*key_exprs)
    candidates_df = prefilter_rows(define(df, **key_exprs), key_df).suspects
    return skew_safe_join(
        candidates_df, key_df.distinct(), list(key_exprs), "left_semi"
    ).drop(*key_exprs)

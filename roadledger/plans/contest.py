"""Resolve interdependent unique key conflicts and capacity limits.

A rejected record frees its key for a later record, and a duplicate consumes no capacity, so a later
record may fit. The two checks alternate until they converge. Each status depends only on earlier
records, so the result matches inserting the records sequentially.

Only the first pass covers the whole table. Later passes resolve key ownership among records that
share a key, and reallocate capacity only in groups where key ownership changed.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.functions.text import any_of
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.operators.sieve import (
    should_prefilter,
    prefilter_rows,
    find_duplicate_candidates,
)
from roadledger.rules.verdicts import (
    IS_PENDING_OR_STORED,
    IS_STORED,
    IS_ACCEPTED_OR_WARNED,
    Key,
    accept_pending,
    flag_key_conflicts,
)
from roadledger.session import materialize

# Spark broadcasts group keys below this fraction of a large table, so no prefilter is needed.
_BROADCAST_FRACTION = 1 / 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConflictRules:
    """Unique ``keys`` and an optional capacity rule applied within each ``group``."""

    keys: Sequence[Key]
    share_room: Callable[[DataFrame], DataFrame] | None
    group: Sequence[str]

    def settle(self, df: DataFrame) -> DataFrame:
        """Set each row's status by capacity and add ``_taken``, an array of per-key conflict flags.

        Duplicates are checked for capacity too, so any number of rejected records with the same
        key costs one pass. The result reads only materialized tables.
        """
        df = define(df, _screened="status")
        key_conditions = [(key, IS_PENDING_OR_STORED) for key in self.keys]
        df = find_duplicate_candidates(df, *self.keys).apply(
            lambda candidates: flag_key_conflicts(
                candidates, key_conditions, "_is_contested"
            ),
            _taken=f"array_repeat(false, {len(key_conditions)})",
            _is_contested="false",
        )
        conflicting, non_conflicting = self._judge(df)
        related, revisions = non_conflicting, []
        while True:
            checked = materialize(self._find_holders(conflicting))
            changed = checked.filter("_taken != _assumed")
            if not (n_changed := changed.count()):
                break
            _log.info("%d records have won or lost a key", n_changed)
            conflicting = checked.select(conflicting.columns)
            if self.share_room is None:
                continue
            if len(revisions) == 1:
                related = materialize(
                    self._within(related, self._groups_of(conflicting))
                )
            groups = self._groups_of(changed)
            affected = define(
                self._within(conflicting.union(related), groups), status="_screened"
            )
            revised_conflicting, revised_related = self._judge(
                affected.select(df.columns)
            )
            conflicting = self._within(conflicting, groups, "left_anti").unionByName(
                revised_conflicting
            )
            revisions.append(define(revised_related, _pass=str(len(revisions))))
        resolved = conflicting.unionByName(self._latest(non_conflicting, revisions))
        resolved = materialize(resolved, dense=True) if revisions else resolved
        return resolved.drop("_screened", "_is_contested")

    def _judge(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply the capacity rule and return the rows with and without key conflicts."""
        validated = accept_pending(self.share_room(df) if self.share_room else df)
        validated = materialize(validated, dense=True)
        return validated.filter("_is_contested"), validated.filter("NOT _is_contested")

    def _find_holders(self, conflicting: DataFrame) -> DataFrame:
        """Recompute ``_taken``. A new key owner must be within capacity with no other conflict."""
        flags = [f"_taken[{index}]" for index in range(len(self.keys))]
        key_conditions = [
            (
                key,
                f"{IS_STORED} OR _fits AND NOT {any_of(other for other in flags if other != flag)}",
            )
            for flag, key in zip(flags, self.keys)
        ]
        df = define(
            conflicting,
            _fits=IS_ACCEPTED_OR_WARNED,
            _verdict="status",
            _assumed="_taken",
            status="_screened",
        )
        return define(flag_key_conflicts(df, key_conditions), status="_verdict")

    def _groups_of(self, df: DataFrame) -> DataFrame:
        """Materialize the distinct group keys so Spark knows their size when planning joins."""
        return materialize(df.select(*self.group).distinct())

    def _within(
        self, df: DataFrame, groups: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        def join_groups(candidates: DataFrame) -> DataFrame:
            return skew_safe_join(candidates, groups, self.group, how).select(
                df.columns
            )

        if not should_prefilter(groups, _BROADCAST_FRACTION):
            return join_groups(df)
        prefiltered = prefilter_rows(df, groups.select(*self.group))
        return (
            join_groups(prefiltered.suspects)
            if how == "left_semi"
            else prefiltered.apply(join_groups)
        )

    def _latest(self, initial: DataFrame, revisions: list[DataFrame]) -> DataFrame:
        """Return each group's rows from the latest pass that processed it."""
        if not revisions:
            return initial
        revised = union_all(revisions)
        last_passes = materialize(
            summarize(revised, self.group, _last_pass="max(_pass)")
        )
        revised = skew_safe_join(revised, last_passes, self.group, "inner").filter(
            "_pass = _last_pass"
        )
        return self._within(initial, last_passes, "left_anti").union(
            revised.select(initial.columns)
        )

"""Partition each depot's transport requests into independent time ranges.

A request can occupy a driver from its departure until the end of the rest period after its last
deferral. Requests whose intervals overlap transitively form a ``stretch``, and processing order
only matters within a stretch. Adjacent small stretches are packed into a ``lane``, which is
processed by one task.

Possible deferrals alone would link each day to the next. They are ruled out up front wherever a
depot is guaranteed to have a free driver, so an overnight gap is enough to end a stretch.
"""

from pyspark.sql import DataFrame

from roadledger.functions.arrays import count_at_most
from roadledger.functions.formulas import rest_end_micros
from roadledger.functions.times import DAY, HOUR, floor_div
from roadledger.operators.intervals import with_max_prior_end
from roadledger.operators.keys import (
    define,
    flag_matches,
    skew_safe_join,
    summarize,
    union_all,
)
from roadledger.policy import Policy
from roadledger.session import materialize

LANE_KEY = ["depot_id", "lane"]

_PERIOD_KEY = ["depot_id", "period"]
_CUMULATIVE_BY_PERIOD = "OVER (PARTITION BY depot_id ORDER BY period)"
_CUMULATIVE_BY_HOUR = "OVER (PARTITION BY depot_id ORDER BY hour)"


def with_max_delay(
    requests: DataFrame, busy_intervals: DataFrame, depots: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``max_delay``, a request's maximum deferral in days (0 if a driver is guaranteed).

    Each of a depot's ``busy_intervals``, and each request on every day it could be scheduled,
    counts as demand for one driver. If the demand overlapping a period's requests, including their
    own, is at most ``n_drivers`` in ``depots``, they all get a driver in any processing order.
    """
    requests = define(requests, period=_period_expr(policy))
    periods = summarize(
        define(requests, max_delay="0"), _PERIOD_KEY, **_time_span_aggs(policy)
    )
    delay_expr = f"explode(sequence(0, {policy.max_deferral_days})) AS delay"
    attempts = define(
        requests.selectExpr("*", delay_expr), start=f"start + delay * {DAY}"
    )
    attempts = define(attempts, until=rest_end_micros("start", "duration_h", policy))
    demand = union_all(
        df.select("depot_id", "start", "until") for df in (attempts, busy_intervals)
    )
    overlap_counts = skew_safe_join(
        _count_overlaps(periods, demand), depots, ["depot_id"], "inner"
    )
    guaranteed_periods = materialize(
        overlap_counts.filter("n_claims <= n_drivers").select(_PERIOD_KEY)
    )
    flagged = flag_matches(requests, guaranteed_periods, _PERIOD_KEY, "is_assured")
    result = define(flagged, max_delay=f"IF(is_assured, 0, {policy.max_deferral_days})")
    return result.drop("period", "is_assured")


def partition_into_lanes(
    requests: DataFrame, policy: Policy, lane_size: int
) -> DataFrame:
    """Add ``stretch`` and ``lane``. A lane ends with the stretch that fills it to ``lane_size``.

    Requests departing within the minimum request duration of each other always overlap, so they
    are pre-aggregated by period. The size of each depot's window partition is then bounded by the
    date range, regardless of the number of requests.
    """
    requests = define(requests, period=_period_expr(policy))
    periods = summarize(requests, _PERIOD_KEY, n="count(*)", **_time_span_aggs(policy))
    periods = with_max_prior_end(periods, ["depot_id"], "period", "closes")
    periods = define(periods, n_before=f"sum(n) {_CUMULATIVE_BY_PERIOD} - n")
    periods = define(
        periods,
        stretch=f"max(IF(opens <= reach, NULL, n_before)) {_CUMULATIVE_BY_PERIOD}",
    )
    lanes = periods.selectExpr(
        *_PERIOD_KEY, "stretch", f"stretch DIV {lane_size} AS lane"
    )
    return skew_safe_join(requests, lanes, _PERIOD_KEY, "inner").drop("period")


def replicate_to_lanes(
    busy_intervals: DataFrame, requests: DataFrame, policy: Policy
) -> DataFrame:
    """Replicate each of a depot's ``busy_intervals`` to every ``lane`` of ``requests`` it overlaps.

    A depot's lanes are disjoint in time, so two binary searches find the overlapping range.
    """
    spans = summarize(requests, LANE_KEY, **_time_span_aggs(policy))
    sorted_spans = "sort_array(collect_list(struct(lane, opens, closes)))"
    depots = summarize(spans, ["depot_id"], spans=sorted_spans).selectExpr(
        "depot_id", "spans.lane AS lanes", "spans.opens", "spans.closes"
    )
    lane_ranges = define(
        skew_safe_join(busy_intervals, depots, ["depot_id"], "inner"),
        n_over=count_at_most("closes", "start - 1"),
        n_begun=count_at_most("opens", "until"),
    )
    overlapping_lanes = "slice(lanes, n_over + 1, n_begun - n_over)"
    return lane_ranges.selectExpr(
        *busy_intervals.columns, f"explode({overlapping_lanes}) AS lane"
    )


def _count_overlaps(periods: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the intervals overlapping each period as ``n_claims``.

    This is the number started by the period's last hour minus the number ended before its first.
    Intervals are aggregated by hour before the sweep and are never joined to periods.
    """

    def unpivot_endpoints(
        df: DataFrame, start_col: str, end_col: str, *id_cols: str
    ) -> DataFrame:
        stack_expr = f"stack(2, {floor_div(start_col, HOUR)}, false, {floor_div(end_col, HOUR)}, true)"
        return df.selectExpr(*id_cols, f"{stack_expr} AS (hour, is_end)")

    events = unpivot_endpoints(intervals, "start", "until", "depot_id")
    events = define(events, hour="hour + int(is_end)")
    count_aggs = {"n_begun": "count_if(NOT is_end)", "n_over": "count_if(is_end)"}
    events = summarize(events, ["depot_id", "hour"], **count_aggs)
    sweep = union_all(
        [events, unpivot_endpoints(periods, "opens", "closes", *_PERIOD_KEY)]
    )
    sweep = define(
        sweep, **{name: f"sum({name}) {_CUMULATIVE_BY_HOUR}" for name in count_aggs}
    )
    period_endpoints = sweep.filter("period IS NOT NULL")
    return summarize(
        period_endpoints, _PERIOD_KEY, n_claims="sum(IF(is_end, n_begun, -n_over))"
    )


def _period_expr(policy: Policy) -> str:
    """Return a SQL expression that buckets departure times by the minimum request duration."""
    return floor_div("start", max(policy.rest_hours, 1) * HOUR)


def _time_span_aggs(policy: Policy) -> dict[str, str]:
    """Return aggregates for the time span (``opens`` to ``closes``) that requests can occupy."""
    latest_end = rest_end_micros(f"start + max_delay * {DAY}", "duration_h", policy)
    return {"opens": "min(start)", "closes": f"max({latest_end})"}

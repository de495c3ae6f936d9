"""Waterfall allocation of ordered funds to ordered claims, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.money import SUBTOTAL, TOTAL
from sparkledger.operators.timeline import Timeline, latest, total
from sparkledger.storage.scratch import Scratch


def allocate(
    claims: DataFrame,
    funds: DataFrame,
    key: str,
    claim_order: Sequence[str],
    fund_order: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Allocate each key's funds to its claims in order, exhausting each fund before the next.

    Both inputs must have a positive `amount`, and the last column of each ordering is that input's
    id. Returns the key, both ids, the `amount` paid and the fund's remaining balance as `left`. Any
    unfunded remainder is returned as one row per claim with a null fund id. Null keys match no
    funds.

    Running totals map a key's claims and funds to intervals on a shared axis, where each overlap is
    a payment. The intervals are merged like two timelines, which avoids a per-key cross join.
    """
    funds = funds.filter(F.col(key).isNotNull())
    claim_id = claim_order[-1]
    fund_id = fund_order[-1]
    # Append an unbounded sentinel fund with a null id to each key, to absorb unfunded claims.
    sentinel_funds = funds.groupBy(key).agg(
        F.sum("amount").cast(SUBTOTAL).alias("start")
    )
    fund_intervals = _to_cumulative_intervals(funds, key, fund_order).unionByName(
        sentinel_funds, allowMissingColumns=True
    )

    def to_start_events(intervals: DataFrame, side: str, id_col: str) -> DataFrame:
        is_claim = F.lit(side == "claim").alias("is_claim")
        return intervals.select(
            key, "start", is_claim, F.struct(id_col, "end").alias(side)
        )

    claim_intervals = to_start_events(
        _to_cumulative_intervals(claims, key, claim_order), "claim", claim_id
    )
    fund_intervals = to_start_events(fund_intervals, "fund", fund_id)
    events = scratch.keep(
        claim_intervals.unionByName(fund_intervals, allowMissingColumns=True)
    )
    claim = F.col("open_claim")
    fund = F.col("open_fund")
    overlaps = Timeline(events, [key], ["start", "is_claim"]).running(
        events, open_claim=latest(F.col("claim")), open_fund=latest(F.col("fund"))
    )
    # When a claim and a fund share a start, the claim sorts second, so only its row carries both.
    end = F.least(claim["end"], fund["end"])
    return overlaps.filter(claim.isNotNull() & (end > F.col("start"))).select(
        key,
        claim[claim_id].alias(claim_id),
        fund[fund_id].alias(fund_id),
        (end - F.col("start")).cast(TOTAL).alias("amount"),
        (fund["end"] - end).alias("left"),
    )


def _to_cumulative_intervals(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    running_totals = Timeline(df, [key], order_by).running(
        df, end=total(F.col("amount"))
    )
    end = F.col("end").cast(SUBTOTAL)
    start = (end - F.col("amount")).cast(SUBTOTAL)
    return running_totals.select(
        key, order_by[-1], start.alias("start"), end.alias("end")
    )

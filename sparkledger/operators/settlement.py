"""Parallel settlement of a transfer log, with the same result as sequential processing.

A transfer is accepted if its source account has sufficient funds at that point. This depends on
every earlier decision for that account and, through credits, on decisions for other accounts. Most
transfers can be resolved without knowing those: the balance lies between a floor (all pending
debits succeed, no pending credit does) and a ceiling (the reverse), and an amount outside those
bounds has only one possible outcome.

The first pass computes the bounds with running sums and resolves most requests. Each later pass
takes only the pending requests, tightens their bounds, and processes each block sequentially, so a
decision immediately benefits the rest of its block. Passes alternate between two groupings:

* by source account, which resolves consecutive debits of one account, and
* by time, which resolves dependency chains across accounts. The earliest block has no unresolved
  dependencies, so it is always fully resolved.

A grouping that leaves most of its requests pending is not retried, so the passes shrink
geometrically. Requests that neither grouping resolves are inherently sequential. They are written
once, range-partitioned by time, and the ranges are processed in order, with each account's state
forwarded directly to the next range that needs it. Total work is linear in the number of transfers.

Decisions are never revised. No task holds more than one block's worth of state.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.errors import UnsettledTransfersError
from sparkledger.functions.money import SUBTOTAL, TOTAL, or_zero
from sparkledger.operators.lookups import lookup
from sparkledger.operators.ordering import partition_by_range
from sparkledger.operators.timeline import Timeline, total
from sparkledger.storage.scratch import IncrementalUnion, Scratch

logger = logging.getLogger(__name__)

# Approximate number of pending requests processed by one task.
BLOCK_ROWS = 250_000

# A grouping is reused only if its pass resolves at least this fraction of the pending requests.
MIN_DECIDED_FRACTION = 0.25


def resolve_requests(
    requests: DataFrame,
    order_by: Sequence[str],
    scratch: Scratch,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Populate `accepted` for every request, in the order of `order_by`, which must be unique.

    A request has `from_account_id`, `amount`, `opening` (its source's balance before all requests),
    `payee` (the account to credit, if any) and `payee_at_risk` (whether that credit could affect a
    decision). `accepted` is preset where the outcome is order-independent, and null otherwise.
    """
    columns = requests.drop("opening", "payee_at_risk").columns
    is_pending = F.col("accepted").isNull()
    resolved = IncrementalUnion(scratch)
    resolved.add(requests.filter(~is_pending).select(*columns))

    relevant = requests.filter(
        is_pending | (F.col("accepted") & F.col("payee_at_risk"))
    )
    timeline = _build_timeline(relevant, order_by)
    pass_result, n_pending = scratch.keep_measured(
        _resolve_by_bounds(relevant, timeline), F.count_if(is_pending)
    )
    resolved.add(pass_result.filter(~is_pending).select(*columns))

    groupings = ["account", "time"]
    while n_pending:
        logger.info("%d transfers are still undecided", n_pending)
        pending_or_rejected = pass_result.filter(is_pending | ~F.col("accepted"))
        n_blocks = math.ceil(n_pending / block_rows)
        if n_blocks > 1:
            timeline = _build_timeline(pending_or_rejected, order_by)
        bounded = _tighten_bounds(pending_or_rejected, timeline)
        if n_blocks > 1 and not groupings:
            for range_result in _resolve_by_time_range(
                bounded, order_by, scratch, block_rows
            ):
                resolved.add(range_result.select(*columns))
            break

        grouping = groupings.pop(0) if n_blocks > 1 else "time"
        if grouping == "account":
            grouped = bounded.sortWithinPartitions("from_account_id", *order_by)
        else:
            grouped = bounded.repartitionByRange(
                n_blocks, *order_by
            ).sortWithinPartitions(*order_by)
        processed = _resolve_within_partitions(
            grouped, block_rows, in_time_order=grouping == "time"
        )
        pass_result, n_remaining = scratch.keep_measured(
            processed, F.count_if(is_pending)
        )
        if n_remaining and n_blocks == 1:
            raise _unsettled_error(n_remaining, order_by)
        if n_remaining <= (1 - MIN_DECIDED_FRACTION) * n_pending:
            groupings.append(grouping)
        n_pending = n_remaining
        resolved.add(pass_result.filter(~is_pending).select(*columns))
    return resolved.union()


def _resolve_by_time_range(
    bounded: DataFrame, order_by: Sequence[str], scratch: Scratch, block_rows: int
) -> Iterator[DataFrame]:
    """Resolve all requests sequentially, yielding one time range at a time.

    For each account, a range receives the cumulative adjustments to its floor (`up`) and ceiling
    (`down`) from earlier decisions, adds its own, and forwards them to the account's `next` range.
    """
    partitioned, n_ranges = partition_by_range(
        scratch.keep(bounded), order_by, block_rows, scratch
    )
    account_ranges = _build_legs(partitioned).select("account_id", "range").distinct()
    next_range = F.lead("range").over(Window.partitionBy("account_id").orderBy("range"))
    routes = scratch.keep(
        account_ranges.withColumn("next", next_range).dropna().orderBy("range")
    )

    delta = F.col("delta")
    zero = F.lit(0).cast(SUBTOTAL)
    change = F.when(F.col("paid"), delta).otherwise(0)
    adjustments = {
        "up": change - F.least(delta, zero),
        "down": change - F.greatest(delta, zero),
    }
    sums = [F.sum(name).cast(SUBTOTAL).alias(name) for name in adjustments]
    forwarded = IncrementalUnion(scratch)
    forwarded.add(
        routes.drop("range").withColumns(dict.fromkeys(adjustments, zero)).limit(0)
    )
    for range_id in range(n_ranges):
        incoming = forwarded.union().filter(F.col("next") == range_id).drop("next")
        block = partitioned.filter(F.col("range") == range_id)
        adjusted = lookup(
            block, incoming, "account_id", by="from_account_id"
        ).withColumns(
            {
                "floor": F.col("floor") + or_zero("up"),
                "ceiling": F.col("ceiling") + or_zero("down"),
            }
        )
        ordered = (
            adjusted.drop(*adjustments)
            .repartition("range")
            .sortWithinPartitions(*order_by)
        )
        processed = _resolve_within_partitions(ordered, block_rows, in_time_order=True)
        processed, n_remaining = scratch.keep_measured(
            processed, F.count_if(F.col("accepted").isNull())
        )
        if n_remaining:
            raise _unsettled_error(n_remaining, order_by)
        yield processed

        as_pending = {
            "paid": F.col("accepted"),
            "accepted": F.lit(None).cast("boolean"),
        }
        current = (
            _build_legs(processed.withColumns(as_pending))
            .withColumns(adjustments)
            .select(*incoming.columns)
        )
        totals = current.union(incoming).groupBy("account_id").agg(*sums)
        outgoing = totals.join(
            routes.filter(F.col("range") == range_id).drop("range"), "account_id"
        )
        forwarded.add(scratch.keep(outgoing.sortWithinPartitions("next")))


def _unsettled_error(count: int, order_by: Sequence[str]) -> UnsettledTransfersError:
    return UnsettledTransfersError(
        f"{count} transfers stay undecided; is {list(order_by)} unique?"
    )


def _build_legs(requests: DataFrame) -> DataFrame:
    """Build the debit and credit legs for at-risk accounts. Self-transfers have a zero `delta`."""
    is_debit = F.col("is_debit")
    amount = F.col("amount")
    moves_funds = ~F.col("payee").eqNullSafe(F.col("from_account_id"))
    source_at_risk = ~F.col("accepted").eqNullSafe(True)
    legs = requests.withColumn("is_debit", F.explode(F.lit([True, False])))
    is_relevant = F.when(is_debit, source_at_risk).otherwise(
        moves_funds & F.col("payee_at_risk")
    )
    return legs.filter(is_relevant).withColumns(
        {
            "account_id": F.when(is_debit, F.col("from_account_id")).otherwise(
                F.col("payee")
            ),
            "delta": F.when(~moves_funds, 0).when(is_debit, -amount).otherwise(amount),
        }
    )


def _build_timeline(requests: DataFrame, order_by: Sequence[str]) -> Timeline:
    return Timeline(_build_legs(requests), ["account_id"], order_by)


def _with_prior_leg_totals(requests: DataFrame, timeline: Timeline) -> DataFrame:
    """Return pending requests with three running totals over their source account's earlier legs.

    `decided` sums resolved legs, `gains` sums pending credits and `losses` sums pending debits.
    """
    is_pending = F.col("accepted").isNull()
    delta = F.col("delta")
    # Attach the request payload only to its debit leg, to keep the other rows small.
    request = F.when(is_pending & F.col("is_debit"), F.struct(*requests.columns))
    with_totals = timeline.running(
        _build_legs(requests).withColumn("request", request),
        decided=total(F.when(~is_pending, delta), before=True),
        gains=total(F.when(is_pending & (delta > 0), delta), before=True),
        losses=total(F.when(is_pending & (delta < 0), delta), before=True),
    )
    return with_totals.dropna(subset="request").select(
        "request.*", "decided", "gains", "losses"
    )


def _with_balance_bounds(with_totals: DataFrame, projected: Column) -> DataFrame:
    """Add `projected`, the source balance if all pending requests succeed, and its two bounds."""
    return with_totals.withColumns(
        {
            "projected": projected.cast(SUBTOTAL),
            "floor": projected.cast(SUBTOTAL) - F.col("gains"),
            "ceiling": projected.cast(SUBTOTAL) - F.col("losses"),
        }
    ).drop("decided", "gains", "losses")


def _resolve_by_bounds(pending_or_accepted: DataFrame, timeline: Timeline) -> DataFrame:
    """Run the first pass, resolving each request whose amount lies outside its balance bounds."""
    projected = F.col("opening") + F.col("decided") + F.col("gains") + F.col("losses")
    bounded = _with_balance_bounds(
        _with_prior_leg_totals(pending_or_accepted, timeline), projected
    )
    amount = F.col("amount")
    accepted = F.when(F.col("floor") >= amount, True).when(
        F.col("ceiling") < amount, False
    )
    return bounded.withColumn("accepted", accepted).drop("opening", "floor", "ceiling")


def _tighten_bounds(pending_or_rejected: DataFrame, timeline: Timeline) -> DataFrame:
    """Remove the last pass's rejections from `projected` and recompute bounds for pending requests.

    Accepted requests are already included in `projected`, so they are never shuffled again.
    """
    with_totals = _with_prior_leg_totals(pending_or_rejected, timeline)
    return _with_balance_bounds(with_totals, F.col("projected") - F.col("decided"))


def _resolve_within_partitions(
    grouped: DataFrame, block_rows: int, in_time_order: bool
) -> DataFrame:
    """Scan each partition in order, using each decision to tighten the bounds of later requests.

    A decision tightens its source's bounds and, if the whole partition is in time order, its
    payee's. This state is safe to evict at any time, since that only leaves the bounds wider.
    """

    # Nested so they are serialized with the task; executors don't need this package installed.
    def to_unscaled(amounts: pa.Array) -> list[int]:
        """Convert decimals of the same scale to their underlying unscaled 128-bit integers."""
        words = np.frombuffer(
            amounts.buffers()[1], "<i8", 2 * len(amounts), 16 * amounts.offset
        )
        low, high = words[::2], words[1::2]
        if np.array_equal(high, low >> 63):
            return low.tolist()
        return [
            (upper << 64) + lower % 2**64
            for lower, upper in zip(low.tolist(), high.tolist())
        ]

    def resolve_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Cumulative (floor, ceiling) adjustments per account, applied to its later requests.
        adjustments: dict[int, tuple] = {}

        def record_decision(account, delta, accepted):
            change = delta if accepted else 0
            up, down = adjustments.get(account, (0, 0))
            adjustments[account] = (
                up + change - min(delta, 0),
                down + change - max(delta, 0),
            )

        def resolve_request(source, payee, amount, floor, ceiling):
            up, down = adjustments.get(source, (0, 0))
            low, high = floor + up, ceiling + down
            accepted = True if low >= amount else False if high < amount else None
            if payee == source:
                return accepted
            if accepted is None:
                # An unresolved request still tightens the bounds: an accepted transfer never
                # overdraws its source, and a rejection implies a balance below the amount.
                up += min(low, 0) - (low + min(-amount, 0))
                down += max(high - amount, amount) - (high + max(-amount, 0))
                adjustments[source] = (up, down)
            else:
                record_decision(source, -amount, accepted)
                if in_time_order and payee is not None:
                    record_decision(payee, amount, accepted)
            return accepted

        for sources, payees, *amounts in batches:
            if len(adjustments) > 2 * block_rows and not in_time_order:
                adjustments.clear()
            decisions = map(
                resolve_request,
                sources.to_pylist(),
                payees.to_pylist(),
                *map(to_unscaled, amounts),
            )
            yield pa.array(decisions, pa.bool_())

    amount_cols = [F.col(name).cast(TOTAL) for name in ("amount", "floor", "ceiling")]
    accepted = F.arrow_udf(resolve_batches, "boolean").asNondeterministic()(
        "from_account_id", "payee", *amount_cols
    )
    return grouped.withColumn("accepted", accepted).drop("floor", "ceiling")

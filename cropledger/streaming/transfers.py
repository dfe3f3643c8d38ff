"""Match dispatches to receipts in a stream of movements, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cropledger.analytics.transfers import (
    MAX_TRANSIT_DAYS,
    TRANSFER_TAGS,
    to_transfer_legs,
    match_transfer_legs,
    filter_legs_with_order,
)
from cropledger.operators.latest import with_report_date, filter_by_sheet_tags
from cropledger.sources.scratch import staged
from cropledger.sources.store import Store, Transaction
from cropledger.streaming.runner import start_stream
from cropledger.tables import TRANSFER_LEGS, TRANSFER_PAIRS


def _match_transfer_batch(transaction: Transaction, batch: DataFrame) -> None:
    with staged(batch) as new_legs_df:
        date_range_expr = f"sequence(report_date - {MAX_TRANSIT_DAYS}, report_date + {MAX_TRANSIT_DAYS})"
        candidate_dates_df = new_legs_df.selectExpr(
            f"explode({date_range_expr}) AS report_date"
        )
        existing_legs_df = transaction.read_around(TRANSFER_LEGS, candidate_dates_df)
        # Every new pair has either a new dispatch, or an existing dispatch and a new receipt.
        pairs_df = match_transfer_legs(
            new_legs_df, existing_legs_df.unionByName(new_legs_df)
        ).unionByName(match_transfer_legs(existing_legs_df, new_legs_df))
        transaction.append_all({TRANSFER_PAIRS: pairs_df, TRANSFER_LEGS: new_legs_df})


def start_transfer_matching(
    movements: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each matched dispatch-receipt pair exactly once, however late either side arrives."""
    legs_df = filter_legs_with_order(
        to_transfer_legs(
            with_report_date(filter_by_sheet_tags(movements, TRANSFER_TAGS))
        )
    )
    return start_stream(
        TRANSFER_LEGS.conform(legs_df),
        store,
        "transfer_matching",
        _match_transfer_batch,
        interval,
    )

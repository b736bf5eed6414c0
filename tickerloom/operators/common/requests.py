"""Helpers for extracting form submissions from the request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.columns import ColumnOrName

# The order in which logged requests and manually entered forms are applied.
SENT_ORDER = ("sent_at", "request_id")
FORM_ORDER = ("sent_at", "form_id")


def filter_by_action(requests: DataFrame, actions: str | Sequence[str]) -> DataFrame:
    """Filter the request log to the given actions, without deduplicating."""
    action_list = [actions] if isinstance(actions, str) else list(actions)
    return requests.filter(col("action").isin(action_list))


def extract_forms(
    requests: DataFrame, actions: str | Sequence[str], *fields: ColumnOrName
) -> DataFrame:
    """Return one row per request for the given actions, with `request_id` and `fields`.

    The log may contain duplicate rows. They are identical in every column, so a hash-based
    `distinct` over the few selected fields removes them, mostly before the shuffle.
    """
    return filter_by_action(requests, actions).select("request_id", *fields).distinct()

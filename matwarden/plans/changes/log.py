"""Column definitions and helpers shared by the change log jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matwarden.operators.columns import fill_missing_codes
from matwarden.operators.keyed import null_safe_join, last_per_key, union_rows
from matwarden.operators.matrices import flag_allowed
from matwarden.policy import FULL_PROFILE

LISTING_KEY = ["material", "plant"]
CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]
LISTING_VALUE_COLUMNS = ["product_line", *FULL_PROFILE.codes]
STATUS_COLUMNS = ["cross_status", "chain_status"]

# The key, ordering and operation of a change. The full list adds the listing's after-image.
CHANGE_COLUMNS = [*LISTING_KEY, *CHANGE_ORDER_COLUMNS, "op"]
FULL_CHANGE_COLUMNS = [*CHANGE_COLUMNS, *LISTING_VALUE_COLUMNS]

IS_DELETE = "(op = 'D')"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each listing. Supports batch and streaming DataFrames."""
    return last_per_key(changes, LISTING_KEY, CHANGE_ORDER_COLUMNS)


def apply_changes(listings: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_changes` to ``listings``.

    Each upserted listing ends up with exactly one row, and each deleted listing with none.
    """
    upserts = latest_changes.filter(f"NOT {IS_DELETE}").select(listings.columns)
    return union_rows(
        null_safe_join(listings, latest_changes, LISTING_KEY, "left_anti"), upserts
    )


def flag_violations(changes: DataFrame, allowed_statuses: DataFrame) -> DataFrame:
    """Fill missing status codes and add ``violates``, true for upserts with a disallowed pair."""
    flagged = flag_allowed(
        fill_missing_codes(changes, STATUS_COLUMNS), allowed_statuses, "_allowed"
    )
    return flagged.withColumn("violates", expr(f"NOT ({IS_DELETE} OR _allowed)")).drop(
        "_allowed"
    )

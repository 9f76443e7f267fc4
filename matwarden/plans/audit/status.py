"""Status audit: check that each listing has consistent codes and an allowed status and plant.

Material-level values (the first price, and whether any of the material's plants is allowed) come
from a single aggregation that is joined back to the listings. This replaces a full outer join and
a window function, neither of which can split a skewed material key across tasks.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from matwarden.operators import checks
from matwarden.operators.columns import (
    default_empty_list,
    fill_missing_codes,
    lists_as_text,
)
from matwarden.operators.keyed import (
    aggregate,
    first_per_key,
    null_safe_join,
    union_rows,
)
from matwarden.operators.selection import keep_any_populated
from matwarden.plans.inputs import read_plant_rules, read_status_rules
from matwarden.policy import BASIC_PROFILE, FULL_PROFILE, AuditProfile
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, publish
from matwarden.sources.tables import Source, read_table

RULE_LIST_COLUMNS = ["allowed_statuses", "allowed_plants"]
PRICE_COLUMNS = ["material", "row_id", "description", "amount"]
HAS_RULES = "(size(allowed_statuses) + size(allowed_plants) > 0)"
FIRST_PRICE_EXPR = "min_by(price, place)"


@dataclass(frozen=True)
class Catalogue:
    """Input tables for the status audit.

    Attributes:
        listings: the profile's listing columns; extra columns are passed through to the report.
        prices: ``material``, ``description``, ``amount`` and the ``price_order`` columns; extra
            columns are passed through to the report.
        plant_rules: ``product_line`` and ``allowed_plants``.
        status_rules: ``cross_status`` and ``allowed_statuses``.
        price_order: columns that order a material's prices; only the first price is used.
        scope: columns in all four tables that separate independent catalogues, such as a file.
    """

    listings: DataFrame
    prices: DataFrame
    plant_rules: DataFrame
    status_rules: DataFrame
    price_order: tuple[str, ...] = ("row_id",)
    scope: tuple[str, ...] = ()

    @property
    def material_key(self) -> list[str]:
        """The columns that identify a material."""
        return [*self.scope, "material"]

    @property
    def price_values(self) -> list[str]:
        """The value columns that a material takes from its first price record."""
        excluded = {*self.material_key, *self.price_order}
        return [name for name in self.prices.columns if name not in excluded]

    def without_null_material(self) -> "Catalogue":
        """Return a copy without the listings and prices whose material is null."""
        not_null = "material IS NOT NULL"
        return replace(
            self,
            listings=self.listings.filter(not_null),
            prices=self.prices.filter(not_null),
        )

    def without_descriptions(self) -> "Catalogue":
        """Return a copy with null descriptions, to avoid shuffling them when they are unused."""
        return replace(
            self, prices=self.prices.withColumn("description", expr("string(NULL)"))
        )

    def with_first_prices_stored(self) -> "Catalogue":
        """Return a copy with only the first price per material, materialized for repeat audits."""
        first_prices = first_per_key(self.prices, self.material_key, self.price_order)
        return replace(self, prices=materialize(first_prices))

    def ranked_prices(self) -> DataFrame:
        """Return each price record as a ``price`` struct, with its sort key as ``place``."""
        return self.prices.selectExpr(
            *self.material_key,
            f"struct({', '.join(self.price_values)}) AS price",
            f"({', '.join(self.price_order)}) AS place",
        )

    def with_rules(self, df: DataFrame, profile: AuditProfile) -> DataFrame:
        """Fill missing codes in ``df``, then join the allowed statuses and plants for each row."""
        return (
            fill_missing_codes(df, profile.codes)
            .transform(checks.join_status_rules, self.status_rules, self.scope)
            .transform(checks.join_plant_rules, self.plant_rules, self.scope)
            .transform(default_empty_list, RULE_LIST_COLUMNS)
        )


def read_catalogue(
    spark: SparkSession, source: Source, profile: AuditProfile = FULL_PROFILE
) -> Catalogue:
    """Read the central tables and validate that they have the columns ``profile`` requires."""
    return Catalogue(
        listings=read_table(spark, source, "statuses", profile.listing_columns),
        prices=read_table(spark, source, "prices", PRICE_COLUMNS),
        plant_rules=read_plant_rules(spark, source),
        status_rules=read_status_rules(spark, source),
    )


def join_prices(catalogue: Catalogue) -> DataFrame:
    """Join each listing to its material's first price, adding a row per priced, unlisted material.

    ``has_correct_plant`` is true if any listing of the material is at an allowed plant.
    """
    key = catalogue.material_key
    plants = checks.join_plant_rules(
        catalogue.listings, catalogue.plant_rules, catalogue.scope
    )
    plant_flags = checks.check_plant_allowed(plants).selectExpr(
        *key, "is_plant_correct"
    )
    materials = aggregate(
        union_rows(catalogue.ranked_prices(), plant_flags),
        key,
        price=FIRST_PRICE_EXPR,
        has_correct_plant="bool_or(is_plant_correct)",
    )
    listed = null_safe_join(
        catalogue.listings, materials.filter("has_correct_plant IS NOT NULL"), key
    )
    unlisted = materials.filter("has_correct_plant IS NULL").withColumn(
        "has_correct_plant", lit(False)
    )
    return union_rows(listed, unlisted).selectExpr("*", "price.*").drop("price")


def check_listings(
    catalogue: Catalogue, profile: AuditProfile = FULL_PROFILE
) -> DataFrame:
    """Add the rules and the profile's check flags to `join_prices` rows, without filtering any."""
    rows = catalogue.with_rules(join_prices(catalogue), profile)
    if profile.checks_plant_status:
        rows = checks.check_local_status(rows)
    return (
        rows.transform(checks.check_cross_status)
        .transform(checks.check_status_allowed)
        .transform(checks.override_zero_price, profile.zero_price_codes)
        .transform(checks.check_plant_allowed)
    )


def audit_statuses(
    catalogue: Catalogue, profile: AuditProfile = FULL_PROFILE
) -> DataFrame:
    """Build the status report, including passing rows, with the allowed values as arrays.

    The report includes a material's listings at allowed plants. Its other listings are included
    only if it has a price and no listing at an allowed plant, which means it is being sold with no
    plant allowed to deliver it.
    """
    rows = check_listings(catalogue, profile).filter(
        "is_plant_correct OR (NOT has_correct_plant AND amount IS NOT NULL)"
    )
    if profile.drops_unruled_zero_prices:
        rows = keep_any_populated(rows, ["amount", *RULE_LIST_COLUMNS])
    report_cols = profile.report_columns
    extra_listing_cols = [
        name for name in catalogue.listings.columns if name not in report_cols
    ]
    extra_price_cols = [
        name for name in catalogue.price_values if name not in report_cols
    ]
    return rows.selectExpr(*extra_listing_cols, *report_cols, *extra_price_cols)


def read_audit(
    spark: SparkSession, source: Source, profile: AuditProfile = FULL_PROFILE
) -> DataFrame:
    """Build the status report from the central tables without publishing it."""
    return audit_statuses(read_catalogue(spark, source, profile), profile)


def read_audit_flags(
    spark: SparkSession, source: Source, profile: AuditProfile = FULL_PROFILE
) -> DataFrame:
    """Like `read_audit`, but with null descriptions, which makes it much cheaper."""
    return audit_statuses(
        read_catalogue(spark, source, profile).without_descriptions(), profile
    )


def status_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    profile: AuditProfile = FULL_PROFILE,
) -> DataFrame:
    """Audit the catalogue's status codes and plants, and publish the report as ``Statuses``."""
    return lists_as_text(
        publish(read_audit(spark, source, profile), profile.report, output)
    )


def status_audit_basic(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Audit a catalogue that has no plant statuses, and publish the report as ``Total``."""
    return status_audit(spark, source, output, BASIC_PROFILE)

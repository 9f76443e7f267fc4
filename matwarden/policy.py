"""Business rules that define how the audits treat each status code."""

from dataclasses import dataclass

# Status codes with a fixed meaning.
MISSING_STATUS = 0
ON_SALE_STATUSES = (51,)
BLOCKED_STATUSES = (75, 78)

# Actions that the replacement audit recommends to the data owner for a rule.
CANCEL = "cancel replacement"
REVIEW_OLD = "review old product status"
REVIEW_NEW = "review replacement"
APPROVE = "OK"


@dataclass(frozen=True)
class AuditProfile:
    """Configuration for one variant of the status audit.

    Attributes:
        report: name of the table that the audit publishes.
        zero_price_codes: the only chain statuses accepted for a material priced at zero.
        checks_plant_status: whether the plant status is compared with the chain status.
        drops_unruled_zero_prices: whether zero-priced rows with no matching rule are dropped.
    """

    report: str
    zero_price_codes: tuple[int, ...]
    checks_plant_status: bool
    drops_unruled_zero_prices: bool

    @property
    def codes(self) -> list[str]:
        """The status columns that the profile reads."""
        plant_status = ["plant_status"] if self.checks_plant_status else []
        return ["cross_status", *plant_status, "chain_status"]

    @property
    def listing_columns(self) -> list[str]:
        """The required listing columns."""
        return ["material", "plant", "product_line", *self.codes]

    @property
    def flags(self) -> list[str]:
        """The boolean check columns that the profile reports."""
        local_flags = ["is_local_status_equal"] if self.checks_plant_status else []
        return [
            *local_flags,
            "is_cross_status_equal",
            "is_status_accepted",
            "is_plant_correct",
        ]

    @property
    def report_columns(self) -> list[str]:
        """The columns of the published report, in order."""
        context_columns = [
            "description",
            "amount",
            "allowed_statuses",
            "allowed_plants",
        ]
        return [*self.listing_columns, *context_columns, *self.flags]


FULL_PROFILE = AuditProfile(
    report="Statuses",
    zero_price_codes=BLOCKED_STATUSES,
    checks_plant_status=True,
    drops_unruled_zero_prices=True,
)
BASIC_PROFILE = AuditProfile(
    report="Total",
    zero_price_codes=(57, 78),
    checks_plant_status=False,
    drops_unruled_zero_prices=False,
)


@dataclass(frozen=True)
class ReplacementPolicy:
    """The chain statuses that determine the recommended action for a replacement rule.

    Attributes:
        review_old: statuses of the old material that flag that material for review.
        review_new: statuses of the new material that flag the rule for review.
        approve_new: statuses of the new material for which the rule is approved.
    """

    review_old: tuple[int, ...] = (57, 78)
    review_new: tuple[int, ...] = (57, 75, 78)
    approve_new: tuple[int, ...] = ON_SALE_STATUSES


DEFAULT_POLICY = ReplacementPolicy()
REPLACEMENT_REPORT = "Autoreplacement"

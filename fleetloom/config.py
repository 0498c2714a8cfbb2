"""Business rules and configuration for the profile job."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from fleetloom.functions.names import AliasRule
from fleetloom.functions.nulls import NULL_TOKENS

# Vehicle status codes and their display labels in the profile.
DEACTIVATED, ACTIVATED, ON_TRIAL = 0, 1, 4
STATUS_LABELS = {DEACTIVATED: "Deactivated", ACTIVATED: "Activated", ON_TRIAL: "UAT"}

# Settings key for a device's threshold, and the default used when it is unset.
THRESHOLD_KEY = "overallThreshold"
DEFAULT_THRESHOLD = 12.0

# Time zone for local business dates and times.
LOCAL_TIMEZONE = "Asia/Kolkata"

# Stop words for company names: legal suffixes and generic terms that do not identify a company.
NOISE_WORDS = (
    "automotive",
    "co",
    "company",
    "corp",
    "corporation",
    "group",
    "inc",
    "india",
    "industries",
    "limited",
    "ltd",
    "motor",
    "motors",
    "private",
    "pvt",
    "vehicle",
    "vehicles",
)

# Canonical manufacturer names and their keywords. The first matching rule takes precedence.
MANUFACTURER_ALIAS_RULES = (
    AliasRule("maruti suzuki", ("maruti", "suzuki")),
    AliasRule("tata motors", ("tata", "tat")),
    AliasRule("mahindra", ("mahindra",)),
    AliasRule("ashok leyland", ("ashok", "leyland"), needs_all=True),
    AliasRule("bharat benz", ("bharat", "benz"), needs_all=True),
    AliasRule("hyundai", ("hyundai", "hundai")),
    AliasRule("toyota", ("toyota", "kirloskar")),
    AliasRule("volvo", ("volvo",)),
    AliasRule("honda", ("honda",)),
    AliasRule("isuzu", ("isuzu",)),
    AliasRule("force motors", ("force",)),
    AliasRule("eicher", ("eicher",)),
)


@dataclass(frozen=True)
class ProfileConfig:
    """Per-deployment settings for the profile job.

    Attributes:
        partner_id: Partner whose clients are included; None includes all partners.
        bowser_devices: IDs of the devices installed on fuel tankers.
        job_name: Name of the job in the checkpoint log.
        null_keys_match: Whether joins are null-safe, so null join keys match each other. The profile table has
            always been built this way; set to False for standard SQL semantics.
    """

    partner_id: int | None
    bowser_devices: tuple[str, ...] = ()
    job_name: str = "profile_cdc"
    null_keys_match: bool = True
    default_threshold: float = DEFAULT_THRESHOLD
    local_zone: str = LOCAL_TIMEZONE
    noise_words: tuple[str, ...] = NOISE_WORDS
    maker_rules: tuple[AliasRule, ...] = MANUFACTURER_ALIAS_RULES
    null_tokens: tuple[str, ...] = NULL_TOKENS
    status_labels: Mapping[int, str] = field(default_factory=STATUS_LABELS.copy)

    def __post_init__(self) -> None:
        if not isinstance(self.partner_id, int | None):
            raise TypeError(
                f"partner_id must be a whole number, not {self.partner_id!r}"
            )
        for name in ("bowser_devices", "noise_words", "null_tokens"):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} must be a list, not one text")

"""Configuration and labels for match classification."""

from dataclasses import dataclass

# County codes of the voters that contacts are linked to.
SERVICE_COUNTIES = ("24", "31", "41", "43", "60")

# Inclusive ZIP code ranges of the service area.
SERVICE_ZIP_RANGES = (
    (10001, 10292),
    (10301, 10314),
    (10451, 10475),
    (11001, 11001),
    (11004, 11005),
    (11101, 11120),
    (11201, 11239),
    (11249, 11249),
    (11351, 11697),
)

# Values of `match_type`.
INELIGIBLE = "Ineligible: Address outside of NYC"
AMBIGUOUS = "Cannot be determined"
PERFECT_MATCH = "Perfect match"
STRONG_MATCH = "Strong match"
WEAK_MATCH = "Weak match"
NO_MATCH = "No match"
CONFIRMED = "Confirmed"
CONFIDENT_MATCHES = (PERFECT_MATCH, STRONG_MATCH)

# Values of `registration_outcome`. "Not registered" (a party code) and "Not Registered" (no match)
# are different outcomes.
PARTY_LABELS = {
    "DEM": "Democrat",
    "BLK": "Unaffiliated",
    "WOR": "WFP",
    "REP": "Republican",
    "OTH": "Not registered",
}
UNKNOWN_PARTY = "Cannot Be Determined"
NOT_ELIGIBLE = "Not eligible"
NOT_REGISTERED = "Not Registered"

# Staff may record this status for any enrollment outside `MAIN_ENROLLMENTS`.
MINOR_PARTY = "Other"
MAIN_ENROLLMENTS = ("DEM", "REP", "BLK")


@dataclass(frozen=True)
class LinkRules:
    """Configuration for a record linkage run.

    Attributes:
        counties: county codes a voter must match exactly to be a candidate.
        zip_ranges: contacts outside these ZIP ranges are labelled ineligible.
        surname_threshold: minimum similarity, out of 100, for a fuzzy surname match.
        missing_agrees: whether two missing values score as a match in an exact comparison.
        strong_score: minimum score for a strong match.
        weak_score: minimum score for a weak match; voter details are masked below it.
    """

    counties: tuple[str, ...] = SERVICE_COUNTIES
    zip_ranges: tuple[tuple[int, int], ...] = SERVICE_ZIP_RANGES
    surname_threshold: int = 80
    missing_agrees: bool = True
    strong_score: int = 5
    weak_score: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.surname_threshold <= 100:
            raise ValueError("surname_threshold must lie between 1 and 100")
        if not 0 <= self.weak_score <= self.strong_score:
            raise ValueError("weak_score must lie between 0 and strong_score")


DEFAULT_RULES = LinkRules()

"""Default code sets, aliases, thresholds and labels used by the nest and registry jobs.

All values are plain data in frozen dataclasses so a caller can override any of
them (``dataclasses.replace``) without touching job code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Nest-check stage codes, matched exactly and case-sensitively ('*' is a literal).
EGG_CODES = ("E", "A*E", "2AE", "2E", "AE")
CHICK_CODES = ("AD", "A*D", "AFE", "D", "FE", "C", "F", "AF", "2AFE", "2D", "2F", "2FE", "A*F", "A*FE")
PIP_CODES = ("Ep", "Cw", "A*Ep")
DEATH_CODES = ("X", "Eb", "Ex")
EMPTY_CODES = ("N",)
UNKNOWN_CODES = ("U",)

# Plumage stage groups used for the observed duration of each feather stage.
DOWN_CODES = ("D", "DFC", "AD", "A*D", "2AD")
FEATHEREMERGE_CODES = ("FE", "PFC", "AFE", "2AFE", "A*FE")
FEATHERED_CODES = ("F", "MFC", "AF", "2AF", "A*F")

# Plot names written on sheets that stand for a canonical plot.
PLOT_ALIASES = {"RAZO colony": "MAIN", "colony": "MAIN", "RAZO Jumble": "JUMBLE"}

# Retrieval-time codes in the logger log: L = lost, N = probably retrieved, not recorded.
RETRIEVE_LOST = "L"
RETRIEVE_PRESUMED = "N"


@dataclass(frozen=True)
class StageCodes:
    """Code sets that define nest milestones and the daily phenology groups."""

    egg: tuple[str, ...] = EGG_CODES
    chick: tuple[str, ...] = CHICK_CODES
    pip: tuple[str, ...] = PIP_CODES
    death: tuple[str, ...] = DEATH_CODES
    empty: tuple[str, ...] = EMPTY_CODES
    unknown: tuple[str, ...] = UNKNOWN_CODES

    def groups(self) -> dict[str, tuple[str, ...]]:
        return {
            "egg": self.egg,
            "chick": self.chick,
            "pip": self.pip,
            "death": self.death,
            "empty": self.empty,
            "unknown": self.unknown,
        }


@dataclass(frozen=True)
class FeatherCodes:
    """Plumage stage groups, in output column order."""

    down: tuple[str, ...] = DOWN_CODES
    featheremerge: tuple[str, ...] = FEATHEREMERGE_CODES
    feathered: tuple[str, ...] = FEATHERED_CODES

    def groups(self) -> dict[str, tuple[str, ...]]:
        return {"down": self.down, "featheremerge": self.featheremerge, "feathered": self.feathered}


def all_code_sets(stages: StageCodes | None = None, feathers: FeatherCodes | None = None) -> dict[str, tuple[str, ...]]:
    """Every named code set, milestone sets first, then plumage groups."""
    stages = stages or StageCodes()
    feathers = feathers or FeatherCodes()
    return {**stages.groups(), **feathers.groups()}


@dataclass(frozen=True)
class NestSheetLayout:
    """Column layout of the wide nest-check sheets."""

    sheet_col: str = "sheet_id"
    line_col: str = "line_no"
    label_line: int = 1
    visit_prefix: str = "v"
    n_visits: int = 30
    species: str = "RAZO"
    not_used_type: str = "Not Used"
    plot_aliases: dict[str, str] = field(default_factory=lambda: dict(PLOT_ALIASES))

    def visits_in(self, columns: list[str]) -> list[str]:
        """The visit columns among ``columns``, in sheet order, however many there are."""
        numbered = [c for c in columns if c.startswith(self.visit_prefix) and c[len(self.visit_prefix) :].isdigit()]
        return sorted(numbered, key=lambda c: int(c[len(self.visit_prefix) :]))

    def visit_columns(self) -> list[str]:
        return [f"{self.visit_prefix}{i:02d}" for i in range(1, self.n_visits + 1)]


# Outcome labels of the nest classification, in rule order.
LABEL_UNSUCCESSFUL = "Unsuccessful"
LABEL_ALMOST_CERTAIN = "Almost certainly successful"
LABEL_MOST_LIKELY = "Most likely successful"
LABEL_PROBABLY = "Probably successful"
LABEL_DECENT = "Decent chance successful"
LABEL_POSSIBLY = "Possibly successful"
LABEL_ASPIRING = "Aspiring Fledger"
LABEL_NO_DATA = "no_data"
LABEL_TOO_YOUNG = "too_young"
LABEL_OTHER = "unclassified_other"


@dataclass(frozen=True)
class Thresholds:
    """Day and weight thresholds of the nest outcome rules.

    min_duration / reasonable_duration: chick-rearing days for the age rules;
    fe_duration / f_duration: strong plumage evidence (featheremerge >= fe,
    feathered <= f); weak_fe / weak_f: weak plumage evidence in the
    'Aspiring Fledger' rule; a chick seen for fewer than reasonable_duration days fails;
    fledge_weight: grams a chick must reach.
    """

    min_duration: int = 16
    reasonable_duration: int = 13
    fe_duration: int = 11
    f_duration: int = 6
    weak_fe: int = 6
    weak_f: int = 10
    fledge_weight: float = 195.0


@dataclass(frozen=True)
class WeightCohortExclusion:
    """A species-season whose weighings cannot be tied to nests and are dropped."""

    species: str = "RAZO"
    year: int = 2019

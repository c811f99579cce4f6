"""Domain rules of the study, kept apart from the operators that apply them.

The operators know nothing about the country being studied; the age bands,
level groups, the capital's codes, the added and corrected rows and the short
labels all live here, in one value that callers may replace.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Rules:
    # School-age bands of the census, closed ranges of ages in years.
    bands: dict[str, tuple[int, int]] = field(
        default_factory=lambda: {
            "pop_kindergarten": (1, 5),
            "pop_primary": (6, 12),
            "pop_secondary": (13, 18),
        }
    )
    # School levels: id, name, and the registry flags that give a school that level.
    levels: dict[int, str] = field(default_factory=lambda: {0: "kindergarten", 1: "primary", 2: "secondary"})
    level_flags: dict[int, tuple[str, ...]] = field(
        default_factory=lambda: {
            0: ("has_kindergarten",),
            1: ("has_primary",),
            2: ("has_secondary", "has_technical"),
        }
    )
    # Registry flags: the modality a kept school must have, all modality flags, all level flags.
    regular_flag: str = "regular"
    modality_flags: tuple[str, ...] = ("regular", "special", "adult")
    any_level_flags: tuple[str, ...] = ("has_kindergarten", "has_primary", "has_secondary", "has_technical")
    # Census report layout: a section marker starts with this text and ends in a 5-digit code;
    # detail rows start this many rows below the marker.
    marker_prefix: str = "AREA"
    code_width: int = 5
    first_detail_offset: int = 3
    # Width, in report rows, of the slices a long report file is split into for section tagging.
    section_bucket_rows: int = 1 << 20
    # The capital: a province of its own whose districts ("communes") carry codes 2001-2999,
    # summarised by one added department row.
    capital_code: int = 2000
    capital_range: tuple[int, int] = (2000, 2999)
    capital_department: str = "CABA"
    capital_province_id: int = 2
    capital_province: str = "Ciudad Autónoma de Buenos Aires"
    commune_prefix: str = "Comuna "
    commune_report_prefix: str = "Comuna"
    # Department rows added after folding: (department_id, department, province_id), zero population.
    extra_departments: tuple[tuple[int, str, int], ...] = ((94028, "Antártida Argentina", 94),)
    # Code corrections: (province_id, folded department name, new department_id).
    code_patches: tuple[tuple[int, str, int], ...] = (
        (94, "Ushuaia", 94014),
        (94, "Rio Grande", 94007),
    )
    # Short province labels used by the distribution report.
    short_labels: dict[str, str] = field(
        default_factory=lambda: {
            "Ciudad Autónoma de Buenos Aires": "CABA",
            "Santiago del Estero": "Sgo. Estero",
            "Tierra del Fuego": "TDF",
        }
    )
    # Libraries are counted from this founding year on.
    founded_since: int = 1950
    # The department dimension is broadcast to joins with registry rows when a bounded count
    # finds at most this many rows (a country has hundreds to a few thousand departments).
    dimension_broadcast_rows: int = 100_000


    def in_years(self, years: int) -> Rules:
        """Rules whose bands count the people who will be of each band's age after ``years``."""
        return replace(self, bands={name: (max(lo - years, 0), hi - years) for name, (lo, hi) in self.bands.items()})


DEFAULT_RULES = Rules()


def first_flag_rules(rules: Rules = DEFAULT_RULES) -> Rules:
    """Rules under which only the plain secondary flag makes a school secondary."""
    flags = dict(rules.level_flags)
    flags[2] = ("has_secondary",)
    return replace(rules, level_flags=flags)

"""Census cells, measure definitions and output labels.

Everything the reports compute is described here as data: which cells of
which census table feed each rate, which years each formula layout covers,
the direction a rate is ranked in, and the labels the dashboard shows.
The plans in :mod:`equiscope.plans` compile these definitions into column
expressions, so a new measure is a new entry here rather than new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from equiscope.functions.cells import Ratio

# Census cells the measures read, per table, as cell numbers.  A cell is the
# column "<table>e<n>" (n not zero-padded), e.g. B18120e4.
CELLS: dict[str, tuple[int, ...]] = {
    # poverty status by sex by age
    "B17001": (10, 11, 12, 13, 14, 15, 16, 24, 25, 26, 27, 28, 29, 30,
               39, 40, 41, 42, 43, 44, 45, 53, 54, 55, 56, 57, 58, 59),
    # employment by disability, layout used up to 2007
    "B18020": (2, 5, 8, 12, 15, 17, 20, 23, 27, 30),
    # poverty by disability, layout used up to 2007
    "B18030": (2, 6, 9, 12, 15, 19, 22, 25, 28, 29, 33, 36, 39, 42, 46, 49, 52, 55),
    # employment by disability from 2008 (2008 layout cells, then 2009-on cells)
    "B18120": (3, 4, 6, 7, 10, 11, 13, 14, 20, 22, 29),
    # poverty by disability from 2008
    "B18130": (4, 5, 7, 8, 11, 12, 14, 15, 18, 19, 21, 22, 25, 26, 28, 29,
               32, 33, 35, 36, 39, 40, 42, 43),
    # employment status by sex by age
    "B23001": (6, 7, 9, 13, 14, 16, 20, 21, 23, 27, 28, 30, 34, 35, 37, 41, 42, 44,
               48, 49, 51, 55, 56, 58, 62, 63, 65, 69, 70, 72, 73, 75, 78, 80, 83, 85,
               92, 93, 95, 99, 100, 102, 106, 107, 109, 113, 114, 116, 120, 121, 123,
               127, 128, 130, 134, 135, 137, 141, 142, 144, 148, 149, 151, 155, 156,
               158, 159, 161, 164, 166, 169, 171),
    # tenure by age of householder
    "B25007": (3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 15, 16, 17, 18, 19, 20, 21),
    # gross rent as a share of income by age (renter cost burden)
    "B25072": (1, 2, 6, 7, 8, 9, 13, 14, 15, 16, 20, 21, 22, 23, 27, 28, 29),
    # owner costs as a share of income by age (owner cost burden)
    "B25093": (1, 2, 6, 7, 8, 9, 13, 14, 15, 16, 20, 21, 22, 23, 27, 28, 29),
}

# Cells of B18120 in its 2008 layout and in the layout used from 2009 on.
B18120_2008 = (3, 4, 6, 7, 10, 11, 13, 14)
B18120_2009 = (4, 11, 13, 20, 22, 29)


def cell_name(table: str, n: int) -> str:
    return f"{table}e{n}"


ALL_CELLS: tuple[str, ...] = tuple(
    cell_name(t, n) for t, cells in CELLS.items() for n in cells
)

AGE_TABLES = ("B17001", "B23001", "B25007", "B25072", "B25093")


def required_cells(year: int | None) -> tuple[str, ...]:
    """Cells a file of ``year`` must carry for both reports to run on it."""
    names = [cell_name(t, n) for t in AGE_TABLES for n in CELLS[t]]
    if year is None or year < 2005:
        return tuple(sorted(names))
    if year <= 2007:
        names += [cell_name("B18020", n) for n in CELLS["B18020"]]
        names += [cell_name("B18030", n) for n in CELLS["B18030"]]
    else:
        layout = B18120_2008 if year == 2008 else B18120_2009
        names += [cell_name("B18120", n) for n in layout]
        names += [cell_name("B18130", n) for n in CELLS["B18130"]]
    return tuple(sorted(names))


# Display labels, exactly as the dashboard shows them.
TOPIC_EMPLOYMENT = "Employment:equity group population ratio"
TOPIC_POVERTY = "Below poverty level:equity group population ratio"
TOPIC_OWNER_OCC = "Owner-occupied units:equity group population ratio"
TOPIC_OWNER_BURDEN = "Housing cost burden for owners:equity group population ratio"
TOPIC_RENTER_BURDEN = "Housing cost burden for renters:equity group population ratio"

GROUP_NO_DISABILITY = "No disability"
GROUP_DISABILITY = "One or more disabilities"
GROUP_UNDER_35 = "Under 35"
GROUP_35_64 = "35-64"
GROUP_65 = "65+"
GROUP_TOTAL = "Total"

CHAR_DISABILITY = "Disability status"
CHAR_AGE = "Age"

MEASURE_VALUE = "Measure"
MEASURE_RANK = "Rank of measure"
MEASURE_DISPARITY_RANK = "Rank of disparity"

# Token patterns the age labelling step extracts, and the label of each token.
AGE_GROUP_TOKENS = ("under_35", "35_64", "65", "tot")
AGE_TOPIC_TOKENS = ("Owner_occ", "pov", "Employ", "Hburden", "Rburden")
TOPIC_BY_TOKEN = {
    "Owner_occ": TOPIC_OWNER_OCC,
    "pov": TOPIC_POVERTY,
    "Employ": TOPIC_EMPLOYMENT,
    "Hburden": TOPIC_OWNER_BURDEN,
    "Rburden": TOPIC_RENTER_BURDEN,
}
GROUP_BY_TOKEN = {
    "under_35": GROUP_UNDER_35,
    "35_64": GROUP_35_64,
    "65": GROUP_65,
    "tot": GROUP_TOTAL,
}

# Years covered by the disability formulas; earlier years have none.
FIRST_DISABILITY_YEAR = 2005


@dataclass(frozen=True)
class Vintage:
    """One formula layout of a measure, valid for years first..last."""

    first: int | None  # None: no lower bound
    last: int | None  # None: no upper bound
    ratio: Ratio


@dataclass(frozen=True)
class Measure:
    name: str
    topic: str
    group: str
    characteristic: str
    descending: bool  # True: the largest value ranks 1
    vintages: tuple[Vintage, ...]
    disparity: bool = False  # odds ratios publish only their rank

    @property
    def disability(self) -> bool:
        return self.characteristic == CHAR_DISABILITY

    @property
    def complement(self) -> bool:
        """Whether the rate is one minus its quotient, the same in all layouts."""
        return any(v.ratio.complement for v in self.vintages)


def _age(name, topic, group, descending, ratio) -> Measure:
    return Measure(name, topic, group, CHAR_AGE, descending, (Vintage(None, None, ratio),))


Cells = tuple[tuple[str, int], ...]


def s(table: str, *numbers: int) -> Cells:
    """The listed cells of one table."""
    return tuple((table, n) for n in numbers)


def r(table: str, start: int, end: int, step: int) -> Cells:
    """Cells start, start + step, ..., up to and including ``end``."""
    return s(table, *range(start, end + 1, step))


def _below(above: Cells, below: Cells) -> Ratio:
    """The share below poverty: one minus the share at or above it."""
    return Ratio(above, above + below, complement=True)

DISABILITY_RATES: tuple[Measure, ...] = (
    Measure(
        "Employed_disability", TOPIC_EMPLOYMENT, GROUP_DISABILITY, CHAR_DISABILITY, True,
        (
            Vintage(2005, 2007, Ratio(s("B18020", 5, 8, 12, 15), s("B18020", 2))),
            Vintage(2008, 2008, Ratio(s("B18120", 4, 11), s("B18120", 3, 10))),
            Vintage(2009, None, Ratio(s("B18120", 4), s("B18120", 4, 13, 22))),
        ),
    ),
    Measure(
        "Employed_no_disability", TOPIC_EMPLOYMENT, GROUP_NO_DISABILITY, CHAR_DISABILITY, True,
        (
            Vintage(2005, 2007, Ratio(s("B18020", 20, 23, 27, 30), s("B18020", 17))),
            Vintage(2008, 2008, Ratio(s("B18120", 7, 14), s("B18120", 6, 13))),
            Vintage(2009, None, Ratio(s("B18120", 11), s("B18120", 11, 20, 29))),
        ),
    ),
    Measure(
        "Prop_below_poverty_disability", TOPIC_POVERTY, GROUP_DISABILITY, CHAR_DISABILITY, True,
        (
            Vintage(2005, 2007, Ratio(
                s("B18030", 6, 9, 12, 15, 19, 22, 25, 28), s("B18030", 2), complement=True)),
            Vintage(2008, None, _below(
                r("B18130", 5, 40, 7), r("B18130", 4, 39, 7))),
        ),
    ),
    Measure(
        "Prop_below_poverty_no_disability", TOPIC_POVERTY, GROUP_NO_DISABILITY, CHAR_DISABILITY,
        True,
        (
            Vintage(2005, 2007, Ratio(
                s("B18030", 33, 36, 39, 42, 46, 49, 52, 55), s("B18030", 29), complement=True)),
            Vintage(2008, None, _below(
                r("B18130", 8, 43, 7), r("B18130", 7, 42, 7))),
        ),
    ),
)

# Odds ratios, disability over no disability, computed from two rates above.
DISPARITIES: dict[str, tuple[str, str]] = {
    "Employ_disparity": ("Employed_disability", "Employed_no_disability"),
    "Poverty_disparity": ("Prop_below_poverty_disability", "Prop_below_poverty_no_disability"),
}
DISPARITY_MEASURES: tuple[Measure, ...] = tuple(
    Measure(name, TOPIC_EMPLOYMENT if name.startswith("Employ") else TOPIC_POVERTY,
            GROUP_DISABILITY, CHAR_DISABILITY, False, (), disparity=True)
    for name in DISPARITIES
)

_EMP_U35_N = (7, 14, 21, 28, 35, 93, 100, 107, 114, 121)
_EMP_U35_D = (6, 9, 13, 16, 20, 23, 27, 30, 34, 37, 92, 95, 99, 102, 106, 109, 113, 116, 120, 123)
_EMP_MID_N = (42, 49, 56, 63, 70, 128, 135, 142, 149, 156)
_EMP_MID_D = (41, 44, 48, 51, 55, 58, 62, 65, 69, 72, 127, 130, 134, 137, 141, 144, 148, 151,
              155, 158)
_EMP_65_N = (75, 80, 85, 161, 166, 171)
_EMP_65_D = (73, 78, 83, 159, 164, 169)


def _burden(table: str, prefix: str, topic: str) -> tuple[Measure, ...]:
    return (
        _age(f"{prefix}_under_35", topic, GROUP_UNDER_35, False,
             Ratio(s(table, 6, 7, 13, 14), s(table, 2, 9), s(table, 8, 15))),
        _age(f"{prefix}_35_64", topic, GROUP_35_64, False,
             Ratio(s(table, 20, 21), s(table, 16), s(table, 22))),
        _age(f"{prefix}_65", topic, GROUP_65, False,
             Ratio(s(table, 27, 28), s(table, 23), s(table, 29))),
        _age(f"{prefix}_tot", topic, GROUP_TOTAL, False,
             Ratio(r(table, 6, 27, 7) + r(table, 7, 28, 7), s(table, 1),
                                 r(table, 8, 29, 7))),
    )


AGE_RATES: tuple[Measure, ...] = (
    _age("Owner_occ_under_35", TOPIC_OWNER_OCC, GROUP_UNDER_35, True,
         Ratio(s("B25007", 3, 4), s("B25007", 3, 4) + s("B25007", 13, 14))),
    _age("Owner_occ_35_64", TOPIC_OWNER_OCC, GROUP_35_64, True,
         Ratio(r("B25007", 5, 8, 1), r("B25007", 5, 8, 1) + r("B25007", 15, 18, 1))),
    _age("Owner_occ_65_over", TOPIC_OWNER_OCC, GROUP_65, True,
         Ratio(s("B25007", 9, 10, 11), s("B25007", 9, 10, 11) + s("B25007", 19, 20, 21))),
    _age("Prop_below_pov_under_35", TOPIC_POVERTY, GROUP_UNDER_35, True,
         _below(s("B17001", 39, 40, 53, 54), s("B17001", 10, 11, 24, 25))),
    _age("Prop_below_pov_35_64", TOPIC_POVERTY, GROUP_35_64, True,
         _below(s("B17001", 41, 42, 43, 55, 56, 57),
                                    s("B17001", 12, 13, 14, 26, 27, 28))),
    _age("Prop_below_pov_65", TOPIC_POVERTY, GROUP_65, True,
         _below(s("B17001", 44, 45, 58, 59), s("B17001", 15, 16, 29, 30))),
    _age("Employed_under_35", TOPIC_EMPLOYMENT, GROUP_UNDER_35, True,
         Ratio(s("B23001", *_EMP_U35_N), s("B23001", *_EMP_U35_D))),
    _age("Employed_35_64", TOPIC_EMPLOYMENT, GROUP_35_64, True,
         Ratio(s("B23001", *_EMP_MID_N), s("B23001", *_EMP_MID_D))),
    _age("Employed_65_over", TOPIC_EMPLOYMENT, GROUP_65, True,
         Ratio(s("B23001", *_EMP_65_N), s("B23001", *_EMP_65_D))),
    *_burden("B25093", "Hburden", TOPIC_OWNER_BURDEN),
    *_burden("B25072", "Rburden", TOPIC_RENTER_BURDEN),
)

RATES: tuple[Measure, ...] = DISABILITY_RATES + AGE_RATES
ALL_MEASURES: tuple[Measure, ...] = DISABILITY_RATES + DISPARITY_MEASURES + AGE_RATES
BY_NAME: dict[str, Measure] = {m.name: m for m in ALL_MEASURES}

DISABILITY_NAMES = tuple(m.name for m in DISABILITY_RATES)
DISPARITY_NAMES = tuple(DISPARITIES)
AGE_NAMES = tuple(m.name for m in AGE_RATES)
RATE_NAMES = DISABILITY_NAMES + AGE_NAMES

# Column order of the wide measure table.
WIDE_ORDER = DISABILITY_NAMES + DISPARITY_NAMES + AGE_NAMES


def descending_names() -> tuple[str, ...]:
    return tuple(m.name for m in ALL_MEASURES if m.descending)

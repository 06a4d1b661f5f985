"""Row-wise arithmetic over census cells, as Spark SQL expressions.

Formulas are composed as :class:`Expr` values (Spark SQL expression text)
with ``+``, ``-`` and ``*``, and handed to Spark as one column each through
:attr:`Expr.col`.  Spark parses the text once on the JVM, where building the
same tree call by call from Python would cost one round trip per node;
either way the result is an ordinary column that Catalyst optimises and
compiles into generated code.

A missing cell makes every sum and ratio that uses it missing: nothing is
silently treated as zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "CAST('Infinity' AS DOUBLE)"


@dataclass(frozen=True)
class Expr:
    """A Spark SQL expression; arithmetic builds bracketed sums and products."""

    sql: str

    def __add__(self, other) -> Expr:
        return Expr(f"({self.sql} + {sql_of(other)})")

    def __radd__(self, other) -> Expr:
        return Expr(f"({sql_of(other)} + {self.sql})")

    def __sub__(self, other) -> Expr:
        return Expr(f"({self.sql} - {sql_of(other)})")

    def __rsub__(self, other) -> Expr:
        return Expr(f"({sql_of(other)} - {self.sql})")

    def __mul__(self, other) -> Expr:
        return Expr(f"({self.sql} * {sql_of(other)})")

    @property
    def col(self) -> Column:
        return F.expr(self.sql)

    def alias(self, name: str) -> Column:
        return F.expr(f"{self.sql} AS {quote(name)}")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_of(x) -> str:
    """SQL text of an operand: an Expr, a number (as a double) or a column name."""
    if isinstance(x, Expr):
        return x.sql
    if isinstance(x, bool):
        raise TypeError("booleans are not cell values")
    if isinstance(x, (int, float)):
        return f"{float(x)!r}D"
    if isinstance(x, str):
        return quote(x)
    raise TypeError(f"not an expression: {x!r}")


def column(x) -> Column:
    """A Column from an Expr, a column name or a Column."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return x.col


def named(x, name: str) -> Column:
    return x.alias(name) if isinstance(x, Expr) else column(x).alias(name)


def ref(name: str) -> Expr:
    """A column of the frame as an expression."""
    return Expr(quote(name))


def numbered(prefix: str, *numbers: int, digits: int = 0) -> list[str]:
    """Names of the columns ``prefix`` + number, the number padded with zeros to ``digits``."""
    return [f"{prefix}{n:0{digits}d}" for n in numbers]


def double(name: str) -> Expr:
    """A column as a double."""
    return Expr(f"CAST({quote(name)} AS DOUBLE)")


def column_sum(prefix: str, *numbers: int, digits: int = 0) -> Expr:
    """Sum of the numbered columns of any prefix: ``column_sum("B18120m", 4, 11, digits=3)``."""
    return add([double(name) for name in numbered(prefix, *numbers, digits=digits)])


def cell(table: str, n: int) -> Expr:
    """Cell ``n`` of census ``table`` as a double."""
    return double(f"{table}e{n}")


def add(terms: list[Expr]) -> Expr:
    """Sum of the terms, null if any is null."""
    if not terms:
        raise ValueError("a sum needs at least one cell")
    if len(terms) == 1:
        return terms[0]
    return Expr("(" + " + ".join(t.sql for t in terms) + ")")


def cells(table: str, *numbers: int) -> Expr:
    """Sum of an explicit list of cells of one table."""
    return column_sum(f"{table}e", *numbers)


def cell_range(table: str, start: int, end: int, step: int = 1) -> Expr:
    """Sum of cells start, start + step, ..., up to and including ``end``."""
    return cells(table, *range(start, end + 1, step))


def div(numerator, denominator) -> Expr:
    """IEEE division that never raises, whatever the session's ANSI setting.

    x / 0 is +Infinity or -Infinity by the sign of x, 0 / 0 is NaN and a null
    operand gives null.  Plain ``/`` raises under ANSI mode and ``try_divide``
    returns null; either would move such rows in a ranking.
    """
    n, d = sql_of(numerator), sql_of(denominator)
    return Expr(f"(CASE WHEN {d} = 0 THEN {n} * {INFINITY} ELSE {n} / {d} END)")


def share(numerator, denominator) -> Expr:
    """N / D, where D is a published total or a sum of parts."""
    return div(numerator, denominator)


def complement_share(above, below) -> Expr:
    """1 - (A / (A + B)), kept in exactly this floating-point form.

    Writing it as B / (A + B) can differ in the last bit and change ties.
    """
    a, b = _expr(above), _expr(below)
    return 1.0 - div(a, a + b)


def net_share(numerator, universe, excluded) -> Expr:
    """N / (D - X): a share whose universe leaves out the ``excluded`` sum."""
    return div(numerator, _expr(universe) - _expr(excluded))


@dataclass(frozen=True)
class Ratio:
    """A rate as the cells, each (table, number), that it is made of.

    The value is the sum of ``part`` over the sum of ``universe`` without the ``excluded`` cells, or, as a
    ``complement``, one minus that quotient.
    """

    part: tuple[tuple[str, int], ...]
    universe: tuple[tuple[str, int], ...]
    excluded: tuple[tuple[str, int], ...] = ()
    complement: bool = False

    @property
    def numerator(self) -> Expr:
        return add([cell(*c) for c in self.part])

    @property
    def denominator(self) -> Expr:
        universe = add([cell(*c) for c in self.universe])
        return universe - add([cell(*c) for c in self.excluded]) if self.excluded else universe

    @property
    def value(self) -> Expr:
        return quotient(self.numerator, self.denominator, self.complement)


def quotient(numerator, denominator, complement: bool) -> Expr:
    """N / D, or 1 - (N / D)."""
    found = div(numerator, denominator)
    return 1.0 - found if complement else found


def odds(p) -> Expr:
    """p / (1 - p); a proportion of one gives +Infinity."""
    return div(p, 1.0 - _expr(p))


def odds_ratio(p, q) -> Expr:
    """Odds of ``p`` over odds of ``q``, as a ratio of the two odds."""
    return div(odds(p), odds(q))


def _expr(x) -> Expr:
    return x if isinstance(x, Expr) else Expr(sql_of(x))

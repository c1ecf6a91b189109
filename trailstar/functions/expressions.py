"""Column expressions shared by the jobs.  All are built-in Spark functions, so they run inside
whole-stage code generation; none evaluates Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a type-2 dimension row.
OPEN_END = "2040-01-01 00:00:00"

# English weekday names, Sunday first (the survey star numbers Sunday as 0).
WEEKDAYS_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def spaced_address(*parts) -> Column:
    """Parts joined by single spaces; a NULL part is empty but its spaces stay."""
    return F.concat_ws(" ", *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def experience_level(count) -> Column:
    """0 Starter, 1-3 Amateur, 4-10 Professional, above 10 Pirate."""
    n = col(count)
    return (F.when(n <= 0, "Starter")
            .when(n.between(1, 3), "Amateur")
            .when(n.between(4, 10), "Professional")
            .otherwise("Pirate"))


def season(month) -> Column:
    """Months 3-5 Spring, 6-8 Summer, 9-11 Autumn, else Winter."""
    m = col(month)
    return (F.when(m.between(3, 5), "Spring")
            .when(m.between(6, 8), "Summer")
            .when(m.between(9, 11), "Autumn")
            .otherwise("Winter"))


def weekday_name(d) -> Column:
    """Full English day name, e.g. Wednesday."""
    return F.date_format(col(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name, e.g. September."""
    return F.date_format(col(d), "MMMM")


def monday_based_weekday(d) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(col(d))


def sunday_based_weekday(d) -> Column:
    """Sunday 0 .. Saturday 6."""
    return F.dayofweek(col(d)) - 1


def weekday_from_sunday_number(n) -> Column:
    """0 Sunday .. 6 Saturday; any other number gives NULL."""
    names = F.array(*[F.lit(x) for x in WEEKDAYS_FROM_SUNDAY])
    n = col(n)
    return F.when(n.between(0, 6), F.element_at(names, (n + 1).cast("int")))


def quarter_of_month(month) -> Column:
    return ((col(month) - 1) / 3).cast("int") + 1


def integer_average(name: str) -> Column:
    """Aggregate: average of an integer column as an integer, truncated toward zero.

    Spark's ``div`` truncates toward zero (the average of -3 and -4 is -3), as an integer
    ``AVG`` does in SQL Server, whereas ``avg`` returns a double.  NULL for an empty group.
    """
    return F.expr(f"sum(CAST(`{name}` AS BIGINT)) div nullif(count(`{name}`), 0)")


def last_word(s) -> Column:
    """Part after the last space; the whole text if there is none, empty if it ends in one."""
    return F.substring_index(col(s), " ", -1)


def last_two_words(s) -> Column:
    """The last two space-separated words, trimmed; shorter text is only trimmed."""
    return F.trim(F.regexp_replace(col(s), r"^.*? ([^ ]+ [^ ]+)$", "$1"))


def hour_label(h) -> Column:
    """Two-digit hour and ':00', e.g. 09:00."""
    return F.concat(F.lpad(col(h).cast("string"), 2, "0"), F.lit(":00"))


def rain_class(precipitation) -> Column:
    """RAIN at 1.0 mm or more; NULL or less is NO RAIN."""
    p = col(precipitation)
    return F.when(p >= 1.0, "RAIN").otherwise("NO RAIN")


def elapsed_seconds(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero; negative when end is earlier."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def hour_of(ts) -> Column:
    """The timestamp truncated to its hour, as a timestamp without zone."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def categorical_bin(c, members, other: str = "Other") -> Column:
    """Listed values keep their label; every other value becomes ``other``."""
    return F.when(col(c).isin(list(members)), col(c)).otherwise(F.lit(other))


def alias_map(c, mapping: dict) -> Column:
    """Replace listed spellings with their canonical names; other values pass through."""
    if not mapping:
        return col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(c)), col(c))


def differs(left: list, right: list) -> Column:
    """True when any pair differs; NULL equals NULL, comparison is case-sensitive."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~col(a).eqNullSafe(col(b))
    return out

"""Course tables from programme and enrolment pages, with weekly schedule slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftnet.operators.crawl import ok_spider

PROGRAM_CELLS = ["cno", "cname", "plan", "ctype", "required", "credit", "hour", "term", "note"]
ENROL_CELLS = [
    "class_name", "class_room", "department", "cno", "cname", "teacher", "interval", "hour", "credit",
    "max_people", "max_status", "enroll_method", "cur_method", "more_info", "action",
]

TABLE = r"(?i)<table[^>]*>(.*?)</table>"
ROW = r"(?i)<tr[^>]*>(.*?)</tr>"
CELL = r"(?i)<td[^>]*>(.*?)</td>"
ACTION_ID = r"select\('([0-9]*)'\)"
WEEKS = r"([0-9]+-[0-9]+周)"
# A slot: a weekday (Monday to Friday), a part of the day, and a comma list of periods.
SLOT = r"(星期[一二三四五])\s*(上午|下午|晚上)([0-9]+(?:,[0-9]+)*)"


def _cell(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed == "&nbsp;", F.lit("")).otherwise(trimmed)


def extract_html_table(pages: DataFrame, index: int = 0) -> DataFrame:
    """Rows of the ``index``-th table of each page: ``(seq, row, header, cells)``, row from 1.

    CR, LF and tab are removed first; row 0 is the header. Cells are their inner markup
    trimmed of spaces, and a cell that is exactly ``&nbsp;`` is empty.
    """
    flat = pages.select("seq", F.regexp_replace("body", "[\r\n\t]", "").alias("_b"))
    table = F.try_element_at(F.regexp_extract_all("_b", F.lit(TABLE), 1), F.lit(index + 1))
    rows = flat.select(
        "seq",
        F.transform(
            F.regexp_extract_all(table, F.lit(ROW), 1),
            lambda r: F.transform(F.regexp_extract_all(r, F.lit(CELL), 1), _cell),
        ).alias("_rows"),
    ).where(F.size("_rows") > 0)
    body = rows.select("seq", F.col("_rows")[0].alias("header"), F.posexplode(F.slice("_rows", 2, 1 << 30)).alias("_i", "cells"))
    return body.select("seq", (F.col("_i") + 1).cast("int").alias("row"), "header", "cells")


def course_pages(responses: DataFrame, spider: str) -> DataFrame:
    return ok_spider(responses, spider)


def program_courses(table_rows: DataFrame) -> DataFrame:
    """Programme rows with the nine cells as named string columns."""
    return table_rows.select("seq", "row", *[F.get("cells", i).alias(c) for i, c in enumerate(PROGRAM_CELLS)])


def extract_schedules(table_rows: DataFrame) -> DataFrame:
    """Enrolment rows with action id, week range and ``(weekday, part, periods)`` slots.

    Periods are written ``first-last`` from the comma list. Without a week range ``weeks`` is
    null, ``slots`` empty and ``raw`` keeps the time cell.
    """
    named = table_rows.select("seq", "row", *[F.get("cells", i).alias(c) for i, c in enumerate(ENROL_CELLS)])
    time = F.col("interval")
    weeks = F.nullif(F.regexp_extract(time, WEEKS, 1), F.lit(""))
    slots = F.transform(
        F.arrays_zip(
            F.regexp_extract_all(time, F.lit(SLOT), 1).alias("w"),
            F.regexp_extract_all(time, F.lit(SLOT), 2).alias("p"),
            F.regexp_extract_all(time, F.lit(SLOT), 3).alias("n"),
        ),
        lambda z: F.struct(
            z["w"].alias("weekday"),
            z["p"].alias("part"),
            F.concat(F.substring_index(z["n"], ",", 1), F.lit("-"), F.substring_index(z["n"], ",", -1)).alias("periods"),
        ),
    )
    empty = F.array().cast("array<struct<weekday:string,part:string,periods:string>>")
    return named.select(
        "seq",
        "row",
        "cno",
        "cname",
        "teacher",
        F.regexp_extract(F.coalesce("action", F.lit("")), ACTION_ID, 1).alias("action_id"),
        weeks.alias("weeks"),
        F.when(weeks.isNull(), empty).otherwise(slots).alias("slots"),
        F.when(weeks.isNull(), time).alias("raw"),
    )


def filter_courses(courses: DataFrame, text: Column | str) -> DataFrame:
    """Courses whose name contains ``text`` (case-sensitive) and that have a teacher.

    The schedule is flattened to one string: weeks, then each slot's weekday, part and
    periods, joined by single spaces; ``raw`` when there is no week range.
    """
    needle = F.lit(text) if isinstance(text, str) else text
    flat = F.concat_ws(
        " ",
        F.col("weeks"),
        F.array_join(F.transform("slots", lambda s: F.concat_ws(" ", s["weekday"], s["part"], s["periods"])), " "),
    )
    schedule = F.when(F.col("weeks").isNull(), F.col("raw")).otherwise(
        F.when(F.size("slots") > 0, flat).otherwise(F.col("weeks"))
    )
    kept = courses.where(F.col("cname").contains(needle) & (F.coalesce(F.col("teacher"), F.lit("")) != ""))
    return kept.select("seq", "row", "cno", "cname", "teacher", schedule.alias("schedule"))


def course_clashes(courses: DataFrame) -> DataFrame:
    """Pairs of courses on one page whose weeks overlap and that have overlapping periods on a weekday and part of the day."""
    def bounds(text: Column, name: str) -> list[Column]:
        ends = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)
        return [F.get(ends, i).cast("long").alias(f"{name}{i}") for i in (0, 1)]

    lessons = courses.where("weeks is not null").select("seq", "row", "cname", *bounds(F.col("weeks"), "_w"), F.explode("slots").alias("_s")).select(
        "seq", "row", "cname", "_w0", "_w1", "_s.weekday", "_s.part", *bounds(F.col("_s.periods"), "_p")
    )
    others = lessons.select("seq", "weekday", "part", *[F.col(c).alias(f"other_{c}") for c in ("row", "cname", "_w0", "_w1", "_p0", "_p1")])
    both = lessons.join(others, ["seq", "weekday", "part"]).where(
        "row < other_row and _w0 <= other__w1 and other__w0 <= _w1 and _p0 <= other__p1 and other__p0 <= _p1"
    )
    return both.select("seq", "row", "other_row", "cname", "other_cname").distinct()

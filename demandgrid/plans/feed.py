"""Raw feed jobs: load and quarantine extracts, audit files, merge into the history.

Whole jobs write their tables under the shared work folder (see
:mod:`demandgrid.session`) and return what they wrote, read back lazily.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.model import Period
from demandgrid.operators import merge
from demandgrid.session import work_path
from demandgrid.sources import feed as feed_src
from demandgrid.sources.tables import sales_feed, unit_sales

# The weeks around the year end that the raw feed refreshes: Monday 2024-11-25 to
# Sunday 2025-01-05.
YEAR_END = Period("year_end", date(2024, 11, 25), date(2025, 1, 5))


EXTRACT_SCHEMA = (
    "file_name string, received_at timestamp_ntz, line_no bigint, Loc bigint, Sku bigint, Fecha date, Uni bigint, "
    "line string, reason string, status string"
)


def write_extract(feed: DataFrame, out: str) -> None:
    """Classify every line once and write accepted and rejected lines in one pass.

    The output is partitioned by status: ``status=accepted`` is the sales table,
    ``status=rejected`` the quarantine with each line's text and reason. Empty
    lines are skipped. Readers select a status by partition pruning.
    """
    lines = feed_src.classify(feed).where("status != 'empty'")
    rejected_line = F.when(F.col("status") == "rejected", F.col("line")).alias("line")
    lines.select(
        *feed_src.COPY_KEY, "line_no", "Loc", "Sku", "Fecha", "Uni", rejected_line, "reason", "status"
    ).write.mode("overwrite").partitionBy("status").parquet(out)


def read_extract(spark: SparkSession, out: str, status: str = "accepted") -> DataFrame:
    rows = spark.read.schema(EXTRACT_SCHEMA).parquet(out).where(F.col("status") == status)
    if status == "accepted":
        return rows.select(*feed_src.COPY_KEY, "line_no", "Loc", "Sku", "Fecha", "Uni")
    return rows.select(*feed_src.COPY_KEY, "line_no", "line", "reason")


def load_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: parse every extract line, write accepted rows and the quarantine."""
    out = work_path(spark, "sales_extract", fresh=True)
    write_extract(sales_feed(spark, root), out)
    return read_extract(spark, out, "accepted")


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """The date field of every raw feed data line, parsed strictly (null when invalid)."""
    return feed_src.feed_dates(sales_feed(spark, root))


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per received file copy: line counts by status, header layout and re-sends."""
    feed = sales_feed(spark, root)
    return feed_src.file_audit(feed, feed_src.classify(feed))


def feed_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed lines and file copies per reason."""
    return feed_src.reject_reasons(feed_src.classify(sales_feed(spark, root)))


def merge_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: build the stored day totals, quarantine the feed, merge it in place."""
    base = work_path(spark, "merge_sales_feed", fresh=True)
    day_totals = os.path.join(base, "day_totals")
    feed = sales_feed(spark, root)
    merge.write_day_totals(merge.history_day_totals(unit_sales(spark, root)), day_totals)
    extract = os.path.join(base, "extract")
    write_extract(feed, extract)
    merge.merge_day_totals(spark, day_totals, merge.feed_day_totals(feed, read_extract(spark, extract)))
    return merge.read_day_totals(spark, day_totals)


def history_feed_differences(spark: SparkSession, root: str) -> DataFrame:
    """Day totals on which the raw feed and the loaded history disagree, to look at before a merge."""
    return merge.day_total_differences(
        merge.history_day_totals(unit_sales(spark, root)), merge.feed_day_totals(sales_feed(spark, root))
    )


def refresh_weekly_matrix_after_merge(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: weekly cells of the year-end weeks, refreshed after a feed merge.

    The stored weekly cells are built from the history, the feed is merged into
    the day totals, and only the weeks holding a day the feed touched are
    recomputed and overwritten. The result is dense: every pair with a merged
    row in the period on every week label of it.
    """
    base = work_path(spark, "refresh_weekly_matrix", fresh=True)
    day_totals = os.path.join(base, "day_totals")
    cells = os.path.join(base, "week_cells")
    merge.write_day_totals(merge.history_day_totals(unit_sales(spark, root)), day_totals)
    merge.write_week_cells(merge.week_cells(merge.read_day_totals(spark, day_totals), YEAR_END), cells)
    touched = merge.merge_day_totals(spark, day_totals, merge.feed_day_totals(sales_feed(spark, root)))
    merge.refresh_weeks(spark, day_totals, cells, touched, YEAR_END)
    return merge.dense_week_cells(merge.read_week_cells(spark, cells), YEAR_END)


def classified_lines_sql() -> str:
    """SQL stating the line classification: one row per non-header line with its reason."""
    trim = "regexp_replace({}, '^[\\s\\x{{FEFF}}]+|[\\s\\x{{FEFF}}]+$', '', 'g')"
    fields = f"list_transform(string_split(text, '|'), lambda x: {trim.format('x')})"
    return f"""
f AS (SELECT file_name, received_at, line_no, line, {trim.format('line')} AS text FROM sales_feed),
h AS (SELECT file_name, received_at, {fields} AS hdr FROM f WHERE line_no = 1),
hp AS (
  SELECT file_name, received_at,
         len(hdr) = 4 AND list_sort(hdr) = ['Fecha', 'Loc', 'Sku', 'Uni'] AS header_ok,
         hdr = ['Sku', 'Loc', 'Fecha', 'Uni'] AS swapped,
         list_position(hdr, 'Loc') AS pl, list_position(hdr, 'Sku') AS ps,
         list_position(hdr, 'Fecha') AS pf, list_position(hdr, 'Uni') AS pu
  FROM h
),
d AS (
  SELECT f.*, hp.header_ok, {fields} AS flds, hp.pl, hp.ps, hp.pf, hp.pu
  FROM f LEFT JOIN hp ON f.file_name = hp.file_name AND f.received_at = hp.received_at
  WHERE f.line_no <> 1
),
t AS (SELECT *, flds[pl] AS l, flds[ps] AS s, flds[pf] AS fe, flds[pu] AS u FROM d),
c AS (
  SELECT *,
    CASE WHEN text = '' THEN NULL
         WHEN NOT coalesce(header_ok, false) THEN 'bad_header'
         WHEN len(flds) <> 4 THEN 'field_count'
         WHEN NOT regexp_full_match(l, '[0-9]+') THEN 'bad_store'
         WHEN NOT regexp_full_match(s, '[0-9]+') THEN 'bad_product'
         WHEN NOT regexp_full_match(fe, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              OR try_strptime(fe, '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN u IN ('NA', '') THEN NULL
         WHEN NOT regexp_full_match(u, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              OR TRY_CAST(u AS DECIMAL(38, 9)) <> floor(TRY_CAST(u AS DECIMAL(38, 9))) THEN 'bad_units'
    END AS reason,
    CASE WHEN text = '' THEN 'empty' END AS empty_flag
  FROM t
),
cl AS (
  SELECT *, CASE WHEN empty_flag IS NOT NULL THEN 'empty' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END
            AS status
  FROM c
),
acc AS (
  SELECT file_name, received_at, line_no, CAST(l AS BIGINT) AS Loc, CAST(s AS BIGINT) AS Sku,
         CAST(fe AS DATE) AS Fecha,
         CASE WHEN u IN ('NA', '') THEN NULL ELSE CAST(floor(CAST(u AS DECIMAL(38, 9))) AS BIGINT) END AS Uni
  FROM cl WHERE status = 'accepted'
)"""


LOAD_SALES_EXTRACT_SQL = f"WITH {classified_lines_sql()}\nSELECT * FROM acc"

PARSE_DATE_SQL = """
WITH f AS (
  SELECT file_name, received_at, line_no,
         list_transform(string_split(regexp_replace(line, '^[\\s\\x{FEFF}]+|[\\s\\x{FEFF}]+$', '', 'g'), '|'),
                        lambda x: regexp_replace(x, '^[\\s\\x{FEFF}]+|[\\s\\x{FEFF}]+$', '', 'g')) AS flds
  FROM sales_feed WHERE line_no <> 1
)
SELECT file_name, received_at, line_no, flds[3] AS text,
       CASE WHEN regexp_full_match(flds[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(flds[3], '%Y-%m-%d') AS DATE) END AS Fecha
FROM f WHERE len(flds) >= 3
"""

FEED_FILE_AUDIT_SQL = f"""
WITH {classified_lines_sql()},
counts AS (
  SELECT file_name, received_at,
         COUNT(*) FILTER (WHERE status = 'accepted') AS accepted,
         COUNT(*) FILTER (WHERE status = 'rejected') AS rejected,
         COUNT(*) FILTER (WHERE status = 'empty') AS empty
  FROM cl GROUP BY 1, 2
),
copies AS (SELECT file_name, received_at, COUNT(*) AS lines FROM sales_feed GROUP BY 1, 2),
firsts AS (SELECT file_name, MIN(received_at) AS first_at FROM sales_feed GROUP BY 1)
SELECT c.file_name, c.received_at, c.lines, COALESCE(n.accepted, 0) AS accepted,
       COALESCE(n.rejected, 0) AS rejected, COALESCE(n.empty, 0) AS empty,
       COALESCE(hp.header_ok, false) AS header_ok, COALESCE(hp.swapped, false) AS swapped,
       c.received_at > fi.first_at AS resent
FROM copies c
LEFT JOIN counts n ON c.file_name = n.file_name AND c.received_at = n.received_at
LEFT JOIN hp ON c.file_name = hp.file_name AND c.received_at = hp.received_at
LEFT JOIN firsts fi ON c.file_name = fi.file_name
"""

FEED_REJECT_REASONS_SQL = f"""
WITH {classified_lines_sql()}
SELECT reason, COUNT(*) AS lines, COUNT(DISTINCT (file_name, received_at)) AS copies
FROM cl WHERE status = 'rejected' GROUP BY reason
"""

MERGE_SALES_FEED_SQL = f"""
WITH {classified_lines_sql()},
latest AS (SELECT file_name, MAX(received_at) AS received_at FROM sales_feed GROUP BY 1),
src AS (
  SELECT a.Loc, a.Sku, a.Fecha, CASE WHEN COUNT(a.Uni) = COUNT(*) THEN SUM(a.Uni) END AS units
  FROM acc a JOIN latest l ON a.file_name = l.file_name AND a.received_at = l.received_at
  GROUP BY 1, 2, 3
),
tgt AS (
  SELECT Loc, Sku, Fecha, CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS units
  FROM unit_sales WHERE Sku IS NOT NULL AND Fecha IS NOT NULL GROUP BY 1, 2, 3
)
SELECT Loc, Sku, Fecha, CAST(units AS BIGINT) AS units, 'feed' AS source FROM src
UNION ALL
SELECT t.Loc, t.Sku, t.Fecha, CAST(t.units AS BIGINT), 'history' FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.Loc = t.Loc AND s.Sku = t.Sku AND s.Fecha = t.Fecha)
"""

HISTORY_FEED_DIFFERENCES_SQL = f"""
WITH {classified_lines_sql()},
latest AS (SELECT file_name, MAX(received_at) AS received_at FROM sales_feed GROUP BY 1),
src AS (
  SELECT a.Loc, a.Sku, a.Fecha, CASE WHEN COUNT(a.Uni) = COUNT(*) THEN SUM(a.Uni) END AS units
  FROM acc a JOIN latest l ON a.file_name = l.file_name AND a.received_at = l.received_at
  GROUP BY 1, 2, 3
),
tgt AS (
  SELECT Loc, Sku, Fecha, CASE WHEN COUNT(Uni) = COUNT(*) THEN SUM(Uni) END AS units
  FROM unit_sales WHERE Sku IS NOT NULL AND Fecha IS NOT NULL GROUP BY 1, 2, 3
),
days AS (SELECT Fecha FROM src INTERSECT SELECT Fecha FROM tgt)
SELECT COALESCE(t.Loc, s.Loc) AS Loc, COALESCE(t.Sku, s.Sku) AS Sku, COALESCE(t.Fecha, s.Fecha) AS Fecha,
       CASE WHEN s.Loc IS NULL THEN 'history_only' WHEN t.Loc IS NULL THEN 'feed_only' ELSE 'different' END AS status,
       CAST(t.units AS BIGINT) AS history_units, CAST(s.units AS BIGINT) AS feed_units
FROM tgt t FULL JOIN src s ON s.Loc = t.Loc AND s.Sku = t.Sku AND s.Fecha = t.Fecha
WHERE COALESCE(t.Fecha, s.Fecha) IN (SELECT Fecha FROM days)
  AND (s.Loc IS NULL OR t.Loc IS NULL OR t.units IS DISTINCT FROM s.units)
"""

REFRESH_WEEKLY_MATRIX_AFTER_MERGE_SQL = f"""
WITH m AS ({MERGE_SALES_FEED_SQL}),
p AS (SELECT * FROM m WHERE Fecha BETWEEN DATE '2024-11-25' AND DATE '2025-01-05'),
w AS (SELECT Loc, Sku, 'Semana_' || weekofyear(Fecha) || '_' || year(Fecha) AS week,
             SUM(COALESCE(units, 0)) AS units FROM p GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT Loc, Sku FROM p),
l AS (SELECT * FROM (VALUES ('Semana_48_2024'), ('Semana_49_2024'), ('Semana_50_2024'), ('Semana_51_2024'),
                            ('Semana_52_2024'), ('Semana_1_2024'), ('Semana_1_2025')) t(week))
SELECT k.Loc, k.Sku, l.week, CAST(COALESCE(w.units, 0) AS BIGINT) AS units
FROM k CROSS JOIN l LEFT JOIN w ON k.Loc = w.Loc AND k.Sku = w.Sku AND l.week = w.week
"""

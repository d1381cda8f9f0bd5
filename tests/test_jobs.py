"""Write jobs: warehouse creation, repeated backfill, penalties, exports and practice files."""

import json
import tempfile

from pyspark.sql import functions as F

from paddock.plans import field, jobs, playoffs, practice, reports
from paddock.sources.tables import read_table


def _table_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_warehouse_backfill_is_idempotent(spark, small_root):
    wh = jobs.load_warehouse(spark, small_root, tempfile.mkdtemp(prefix="paddock-wh-") + "/wh")
    wh.init()
    stored = wh.read("results").count()
    jobs.backfill_job(spark, small_root, wh)
    once = _table_rows(wh.read("results"))
    drivers_once = _table_rows(wh.read("drivers"))
    jobs.backfill_job(spark, small_root, wh)
    assert _table_rows(wh.read("results")) == once
    assert _table_rows(wh.read("drivers")) == drivers_once
    assert len(once) >= stored
    # Every partition holds only its own season.
    assert wh.read("results").groupBy("race_id").agg(F.countDistinct("series_id", "year").alias("k")) \
        .where("k > 1").count() == 0


def test_penalties_keep_untouched_races(spark, odd_root):
    wh = jobs.load_warehouse(spark, odd_root, tempfile.mkdtemp(prefix="paddock-wh-") + "/wh")
    before = wh.read("results").count()
    rejects = jobs.penalties_job(spark, odd_root, wh)
    assert wh.read("results").count() == before
    known = read_table(spark, odd_root, "racers").select("driver_name")
    assert rejects.join(known, "driver_name").count() == 0


def test_export_writes_every_season(spark, small_root):
    out = tempfile.mkdtemp(prefix="paddock-export-") + "/export"
    lines = reports.write_exports(spark, small_root, out)
    back = spark.read.text(out)
    assert back.count() == lines.count()
    reports_written = {r.report for r in back.select("report").distinct().collect()}
    assert {"points", "stats", "points_summary", "playoff_summary"} <= reports_written


def test_practice_files_have_titles(spark, small_root):
    out = tempfile.mkdtemp(prefix="paddock-practice-") + "/practice"
    practice.write_practice_reports(spark, small_root, out)
    sessions = spark.read.text(f"{out}/sessions")
    titles = sessions.where(F.col("value").endswith(" Practice Results"))
    assert titles.count() == sessions.select("race_id", "session").distinct().count()


def test_race_files(spark, small_root):
    from paddock.plans import files
    out = tempfile.mkdtemp(prefix="paddock-files-") + "/files"
    lines = files.write_race_files(spark, small_root, out)
    back = spark.read.text(out)
    assert back.count() == lines.count()
    heads = lines.where((F.col("file") == "laps_led") & (F.col("line") == 0)).collect()
    assert heads and all(r.text == ",driver_name,laps_led" for r in heads)
    first = lines.where((F.col("file") == "laps_led") & (F.col("line") == 1)).collect()
    assert all(r.text.startswith("0,") for r in first)


def test_season_report_agrees_with_the_tables(spark, small_root):
    report = reports.season_report(spark, small_root)

    def part(name):
        rows = report.where(F.col("report") == name).select("series_id", "year", "entity_id", "ordinal", "total")
        return _table_rows(rows)

    points = reports.points_standings(spark, small_root).select(
        "series_id", "year", "driver_id", "ordinal", "total")
    assert part("points") == _table_rows(points)
    pp = field.playoff_points_standings(spark, small_root).select(
        "series_id", "year", "driver_id", "ordinal", "total")
    assert part("playoff_points") == _table_rows(pp)
    table = playoffs.playoff_standings(spark, small_root).select(
        "series_id", "year", "driver_id", "ordinal", "total")
    assert part("playoffs") == _table_rows(table)


def test_race_columns_begin_at_an_unfolded_preliminary_race(spark):
    """A made-up season: without a race 0 the cells begin at race 1, and a race without points stays blank."""
    from paddock.operators.reports import points_lines
    row = "1L AS series_id, 2024 AS year, {n} AS ordinal, '{n}' AS position, CAST(NULL AS INT) AS delta, 'A, B' AS driver_name, " \
          "9L AS total, 0L AS behind, '' AS cutoff_text, 3 AS as_of, map({cells}) AS race_points"
    table = lambda *cells: spark.sql(" UNION ALL ".join("SELECT " + row.format(n=n + 1, cells=c) for n, c in enumerate(cells)))
    text = lambda t: [r.text for r in points_lines(t).orderBy("line").collect()]
    assert text(table("1, 5L, 3, 4L")) == ['1,,"A, B",9,0,,5,,4']
    assert text(table("1, 5L, 3, 4L", "0, 9L")) == ['1,,"A, B",9,0,,,5,,4', '2,,"A, B",9,0,,9,,,']


def test_exported_cells_equal_the_reports(spark, small_root):
    """Every exported statistics line has the values of the report in its order; the report names all of them."""
    report = {(r.series_id, r.year, r.ordinal): r for r in reports.season_report(spark, small_root).where("report = 'stats'").collect()}
    lines = reports.standings_export(spark, small_root).where("report = 'stats'").collect()
    assert len(lines) == len(report) > 0
    shown = lambda v: "" if v in (None, "0") else v
    for line in lines:
        r = report[line.series_id, line.year, line.line]
        cells = line.text.split(",")
        f = r.figures
        assert cells[:11] == [r.position, f["delta"] or "", r.entity, shown(str(r.total)), *[shown(f[c]) for c in (
            "playoff_points", "wins", "stage_wins", "poles")], f["avg_finish"] or "", shown(f["top_fives"]), shown(f["laps_led"])]
        finishes = json.loads(f["finish_cells"] or "{}")
        first = len(cells) - 11 - r.as_of == 1  # a column for race 0
        assert cells[11:] == [shown(str(finishes.get(str(n), 0))) for n in range(0 if first else 1, r.as_of + 1)]


def test_each_report_is_one_short_file_and_a_second_run_replaces_it(spark, tmp_path):
    """Without Spark's temporary folders and checksum files, which cost more than the reports themselves."""
    from paddock.sources.sinks import write_lines
    rows = [(1, "a/b c", 2, "second"), (1, "a/b c", 1, "first"), (2, None, 1, "Zoë")]
    lines = spark.createDataFrame(rows, "race_id INT, report STRING, line INT, text STRING")
    for _ in range(2):
        write_lines(lines, str(tmp_path / "out"), ["race_id", "report"])
    files = {str(p.relative_to(tmp_path / "out")) for p in (tmp_path / "out").rglob("*") if p.is_file()}
    assert files == {"_SUCCESS", "race_id=1/report=a%2Fb c/lines.txt", "race_id=2/report=__HIVE_DEFAULT_PARTITION__/lines.txt"}
    back = spark.read.text(str(tmp_path / "out"), wholetext=True).select("race_id", "report", "value").collect()
    assert {tuple(r) for r in back} == {(1, "a/b c", "first\nsecond\n"), (2, None, "Zoë\n")}

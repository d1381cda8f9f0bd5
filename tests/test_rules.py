"""Hand-worked cases for the scoring and feed rules, on small rows built here."""

from pyspark.sql import functions as F

from paddock import functions as PF
from paddock.operators import standings as st
from paddock.operators.results import with_points
from paddock.operators.season import round_half_even_tenths


def test_clean_names_and_flags(spark):
    # Made-up names carrying each feed decoration.
    df = spark.createDataFrame([("* Ada Vale #(i)",), ("Bo Reed (P)",), ("Cy Moss (i)",), ("Dé Ñu",), (None,)],
                               "n string")
    out = df.select(PF.clean_name(F.col("n")).alias("c"),
                    F.when(F.col("n").contains("(i)"), 1).alias("i")).collect()
    assert [r.c for r in out] == ["Ada Vale", "Bo Reed", "Cy Moss ", "Dé Ñu", None]
    assert [r.i for r in out] == [1, None, 1, None, None]


def test_laps_led_rules(spark):
    df = spark.createDataFrame(
        [([(0, 10), (21, 25)],), ([(0, 0)],), ([],), (None,), ([(7, 0)],), ([(3, None), (5, 6)],)],
        "spans array<struct<start_lap:int,end_lap:int>>")
    out = df.select(PF.laps_led_from_spans(F.col("spans")).alias("a"),
                    PF.laps_led_legacy(F.col("spans")).alias("b")).collect()
    assert [r.a for r in out] == [15, None, None, None, -6, 2]
    assert [r.b for r in out] == [16, None, None, None, None, 2]


def test_last_pit_gap_labels_elapsed(spark):
    df = spark.createDataFrame(
        [([12, 48], -2.7, 5, 30.0, 4, 3725), ([12, 0], 0.0, 1, 29.5, 6, 0), ([], 1.25, 2, 31.0, None, 90061),
         (None, None, 3, 30.0, 9, None)],
        "pits array<int>, delta double, pos int, lap double, flag int, secs bigint")
    pit = F.transform("pits", lambda x: F.struct(x.alias("pit_in_lap_count")))
    out = df.select(PF.last_pit(pit).alias("p"), PF.gap_text(F.col("delta"), F.col("pos"), F.col("lap")).alias("g"),
                    PF.flag_label(F.col("flag")).alias("f"), PF.elapsed_text(F.col("secs")).alias("e")).collect()
    assert [r.p for r in out] == [48, None, None, None]
    assert [r.g for r in out] == ["-2", "29.500", "1.250", None]
    assert [r.f for r in out] == ["Checkered", "Flag 6 not defined", None, "Not Active"]
    assert [r.e for r in out] == ["1:02:05", "0:00:00", "1 day, 1:01:01", None]


def test_average_halves_to_even(spark):
    df = spark.createDataFrame([(9, 4), (47, 20), (7, 3), (0, 0)], "s bigint, c bigint")
    out = df.select(round_half_even_tenths(F.col("s"), F.col("c")).alias("a")).collect()
    assert [r.a for r in out] == [2.2, 2.4, 2.3, None]


def _scale(spark):
    rows = [(p, 11 - p if p <= 10 else None, 40 if p == 1 else max(37 - p, 1), 40 if p == 1 else max(37 - p, 5),
             1 if p == 1 else None, 5 if p == 1 else None) for p in range(1, 41)]
    return spark.createDataFrame(rows, "position int, stage int, finish int, truck_finish int, playoff_stage int, "
                                       "playoff_finish int")


def test_points_examples(spark):
    rules = spark.createDataFrame([(1, "finish", True), (3, "truck_finish", False)],
                                  "series_id bigint, finish_scale string, fold_preliminary boolean")
    rows = spark.createDataFrame(
        [(1, 3, 1, 3, None, 1, None), (1, 3, 11, None, None, 5, 10), (1, 0, None, None, None, 2, None),
         (1, 4, 2, None, None, None, None), (1, 28, None, None, 1, 2, None), (3, 17, None, None, None, 35, None)],
        "series_id bigint, race_number int, stage1 int, stage2 int, stage3 int, finish int, penalty int")
    out = with_points(rows, _scale(spark), rules).orderBy("series_id", "race_number", "stage1").collect()
    got = {(r.series_id, r.race_number, r.stage1): (r.points, r.playoff_points) for r in out}
    assert got[(1, 3, 1)] == (58, 6)
    assert got[(1, 3, 11)] == (22, 0)
    assert got[(1, 0, None)] == (9, 0)
    assert got[(1, 4, 2)] == (9, 0)
    assert got[(1, 28, None)] == (45, 1)
    assert got[(3, 17, None)] == (5, 0)


def _scored_rows(spark, rows):
    return spark.createDataFrame(
        rows, "series_id bigint, year int, driver_id bigint, driver_name string, race_number int, "
              "ineligible int, points int, finish int")


def test_countback_order_and_labels(spark):
    # A leader and four drivers tied on points with different finishing records.
    rows = [(1, 2000, 9, "Lead", 1, None, 100, 1)]
    for did, name, fins in ((1, "A", [1, 5, 9]), (2, "B", [1, 5]), (3, "C", [2, 2]), (4, "D", [1, 10])):
        for k, f in enumerate(fins):
            rows.append((1, 2000, did, name, k + 1, None, 30 if k == 0 else 0, f))
    # An ineligible row whose finish still counts for the countback of driver C.
    rows.append((1, 2000, 3, "C", 3, 1, 50, 40))
    scored = _scored_rows(spark, rows)
    cur = st.with_tie_labels(st.standings(scored, st.current_views(scored)))
    order = [(r.driver_name, r.label) for r in cur.orderBy("ordinal").collect()]
    assert order == [("Lead", "1"), ("B", "T-2"), ("A", "T-2"), ("D", "T-2"), ("C", "T-2")]


def test_countback_scope_of_an_earlier_view(spark):
    # Tied on points after race 1; B finished better there, A wins race 2 for no points.
    rows = [(1, 2000, 1, "A", 1, None, 30, 3), (1, 2000, 2, "B", 1, None, 30, 2),
            (1, 2000, 1, "A", 2, None, 0, 1), (1, 2000, 2, "B", 2, None, 0, 4)]
    scored = _scored_rows(spark, rows)
    first = st.every_view(scored).where("as_of = 1")

    def order(views, scope):
        out = st.standings(scored, views, countback_scope=scope)
        return [r.driver_name for r in out.orderBy("ordinal").collect()]

    assert order(first, "view") == ["B", "A"]
    assert order(first, "season") == ["A", "B"]
    now = st.current_views(scored)
    assert order(now, "view") == order(now, "season") == ["A", "B"]


def test_movement_with_newcomer(spark):
    prev = spark.createDataFrame([(1, 2000, "A", 1), (1, 2000, "B", 2), (1, 2000, "C", 3)],
                                 "series_id bigint, year int, who string, ordinal int")
    cur = spark.createDataFrame([(1, 2000, "B", 1), (1, 2000, "D", 2), (1, 2000, "A", 3), (1, 2000, "C", 4)],
                                "series_id bigint, year int, who string, ordinal int")
    has = spark.createDataFrame([(1, 2000)], "series_id bigint, year int")
    out = {r.who: r.delta for r in st.movement(cur, prev, ["series_id", "year"], "who", has).collect()}
    assert out == {"B": 1, "D": 2, "A": -2, "C": -1}

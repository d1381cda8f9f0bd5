"""The points table, cutoff margins, playoff points, playoff rounds, resets and the finale
against a plain-Python reading of the rules.

The test builds small seasons (made-up drivers and results) that stop at every phase: a round
open, a round just ended, the last three-race round ended, the finale running and the finale
run. Odd rows are included: a stored copy of a row, a driver ineligible everywhere, a missed race
covered by a waiver, a missed race without one, a penalty, and an ineligible row inside a round.
"""

import math
import random
import tempfile

import pytest

from paddock.plans import field, playoffs, reports
from paddock.schemas import ddl

SERIES = 1
R, FIELD, QRANK, LADDER, FINAL_BASE, BONUS = 2, 4, 6, [4, 3, 2], 5000, [3, 2, 1]
STAGE = [10, 9, 8, 7, 6, 5, 4, 3]
FINISH = [40, 35, 34, 33, 32, 31, 30, 29]
NAMES = {1: "Ann", 2: "Bob", 3: "Cat", 4: "Dan", 5: "Eve", 6: "Fay", 7: "Gus"}
# year -> (races with results, whether the last of them is finished)
SEASONS = {2030: (9, True), 2031: (9, False), 2032: (8, True), 2033: (5, True), 2034: (4, True),
           2035: (5, False), 2036: (2, True), 2037: (1, True)}


def _season_rows(year, n, last_done):
    rnd = random.Random(year)
    rows = []
    for race in range(1, n + 1):
        present = [d for d in NAMES if not (d == 5 and race == 1) and not (d == 4 and race == 2)]
        order = {k: rnd.sample(present, len(present)) for k in ("s1", "s2", "f")}
        running = race == n and not last_done
        for d in present:
            rows.append({
                "driver_id": d, "race_id": year * 100 + race, "qual": None, "pole": None,
                "stage1": order["s1"].index(d) + 1, "stage2": None if running else order["s2"].index(d) + 1,
                "stage3": None, "finish": None if running else order["f"].index(d) + 1, "laps_led": None,
                "ineligible": 1 if d == 7 or (d == 2 and race == R + 2) else None, "encumbered": None,
                "penalty": 10 if (d == 3 and race == R + 1) else None, "car_number": d,
                "manufacturer": "M", "sponsor": "S", "series_id": SERIES, "year": year})
    rows.append(dict(rows[0]))
    return rows


@pytest.fixture(scope="module")
def season_root(spark):
    root = tempfile.mkdtemp(prefix="paddock-playoffs-")
    results = [r for y, (n, done) in SEASONS.items() for r in _season_rows(y, n, done)]
    tables = {
        "race_results": results,
        "race_calendar": [{"race_id": y * 100 + k, "series_id": SERIES, "year": y, "start_time": None,
                           "track_id": 1, "race_name": f"Race {k}", "race_number": k, "stage_length": 50,
                           "total_laps": 150} for y in SEASONS for k in range(1, 10)],
        "racers": [{"driver_id": d, "driver_name": n} for d, n in NAMES.items()],
        "points_scale": [{"position": p + 1, "stage": STAGE[p], "finish": FINISH[p], "truck_finish": FINISH[p],
                          "playoff_stage": 1 if p == 0 else None, "playoff_finish": 5 if p == 0 else None}
                         for p in range(len(STAGE))],
        "series_rules": [{"series_id": SERIES, "series_name": "Top", "regular_races": R, "field_size": FIELD,
                          "total_races": 9, "qualifying_rank": QRANK, "ladder": LADDER, "final_base": FINAL_BASE,
                          "finish_scale": "finish", "fold_preliminary": False, "bonus": BONUS}],
        "waivers": [{"driver_id": 4, "series_id": SERIES, "year": y} for y in SEASONS],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ddl(name)).write.parquet(f"{root}/{name}.parquet")
    return root


def _at(scale, pos):
    return scale[pos - 1] if pos is not None and 1 <= pos <= len(scale) else 0


def _facts(year, upto=None):
    """Season facts by the rules: rows, N, standings, the field, the bonus and earned playoff points.

    With ``upto`` the season is seen after that race (rows of later races left out).
    """
    n_races, last_done = SEASONS[year]
    rows = list({(r["race_id"], r["driver_id"]): r for r in _season_rows(year, n_races, last_done)}.values())
    for r in rows:
        r["n"] = r["race_id"] % 100
    rows = [r for r in rows if upto is None or r["n"] <= upto]
    N = max(r["n"] for r in rows)
    finished = {k: any((r["finish"] or 0) > 0 for r in rows if r["n"] == k) for k in range(1, N + 1)}
    elig = [r for r in rows if r["ineligible"] is None]
    pen = lambda r: r["penalty"] or 0
    pts = lambda r: _at(STAGE, r["stage1"]) + _at(STAGE, r["stage2"]) + _at(STAGE, r["stage3"]) \
        + _at(FINISH, r["finish"]) - pen(r)
    race_pts = lambda r: _at(STAGE, r["stage1"]) + _at(STAGE, r["stage2"]) + _at(FINISH, r["finish"]) - pen(r)
    pp = lambda r: sum(1 for s in (r["stage1"], r["stage2"], r["stage3"]) if s == 1) + (5 if r["finish"] == 1 else 0)

    def standings(m):
        drivers = {r["driver_id"] for r in elig if r["n"] <= m}
        key = {d: (-sum(pts(r) for r in elig if r["driver_id"] == d and r["n"] <= m),
                   sorted(r["finish"] for r in rows if r["driver_id"] == d and 1 <= r["n"] <= m
                          and r["finish"] is not None), NAMES[d], d) for d in drivers}
        return sorted(drivers, key=lambda d: key[d])

    M = min(N, R)
    st = standings(M)
    attended = {d for d in NAMES if len({r["n"] for r in rows if r["driver_id"] == d and 1 <= r["n"] <= M}) == M}
    cands = [d for i, d in enumerate(st) if i + 1 <= QRANK and (d in attended or d == 4)]
    winners = [d for d in cands if any(r["finish"] == 1 for r in rows if r["driver_id"] == d and 1 <= r["n"] <= M)]
    winners = winners[:FIELD]
    field = winners + [d for d in cands if d not in winners][:FIELD - len(winners)]
    started = N > R or (N == R and finished[R])
    bonus = {d: (BONUS[i] if i < len(BONUS) else 0) for i, d in enumerate(standings(R))} if started else {}
    earned = lambda d, x: sum(pp(r) for r in elig if r["driver_id"] == d and 1 <= r["n"] <= x)
    return {"rows": rows, "elig": elig, "N": N, "M": M, "finished": finished, "standings": standings,
            "pts": pts, "race_pts": race_pts, "field": field, "cands": cands, "winners": winners,
            "started": started, "bonus": bonus, "earned": earned}


def _expected(year, upto=None):
    """Rounds, finalists, table totals and the table of one season at its current race, by the rules."""
    f = _facts(year, upto)
    rows, N, finished, field, bonus, earned = f["rows"], f["N"], f["finished"], f["field"], f["bonus"], f["earned"]
    race_pts = f["race_pts"]
    if not f["started"]:
        return [], [], {}, []
    L = len(LADDER)
    c = max(1, math.ceil((N - R) / 3))
    c = L if c > L - 1 else c
    ended = c < L and R + 3 * c <= N and finished.get(R + 3 * c, False)
    alive, rounds, prev_rank, last = list(field), [], {}, {}
    for r in range(1, min(c, L - 1) + 1):
        races = range(R + 3 * r - 2, min(R + 3 * r, N) + 1)
        fig = {}
        for d in alive:
            mine = [x for x in rows if x["driver_id"] == d and x["n"] in races]
            p = sum(race_pts(x) for x in mine if x["ineligible"] is None)
            seed = bonus.get(d, 0) + earned(d, R + 3 * (r - 1))
            best = min(((x["finish"], x["n"]) for x in mine if x["finish"] is not None), default=None)
            fig[d] = {"points": p, "seed": seed, "total": 1000 * (r + 1) + p + seed,
                      "win": any(x["finish"] == 1 for x in mine), "best": best}
        order = sorted(alive, key=lambda d: (not fig[d]["win"], -fig[d]["total"],
                                             fig[d]["best"] or (math.inf, math.inf), prev_rank.get(d, math.inf),
                                             NAMES[d], d))
        passed = c > r or (c == r and ended)
        nxt = [d for i, d in enumerate(order) if passed and i + 1 <= LADDER[r]]
        for i, d in enumerate(order):
            rounds.append((year, r, d, 1000 * (r + 1), fig[d]["points"], fig[d]["seed"], fig[d]["total"],
                           fig[d]["win"], i + 1, d in nxt))
            last[d] = (r, fig[d]["total"], i + 1, fig[d]["win"])
        prev_rank = {d: i + 1 for i, d in enumerate(order)}
        alive = nxt
    totals = {d: t for d, (_, t, _, _) in last.items()}
    stage = {d: lr for d, (lr, _, _, _) in last.items()}
    finish_key, special = {}, set()
    final = []
    if c == L:
        fr = R + 3 * (L - 1) + 1
        done = finished.get(fr, False)
        fig = {}
        for d in alive:
            mine = [x for x in rows if x["driver_id"] == d and x["n"] == fr]
            fp = sum(_at(FINISH, x["finish"]) for x in mine if x["ineligible"] is None)
            fin = min((x["finish"] for x in mine if x["finish"] is not None), default=None)
            fig[d] = (FINAL_BASE + (fp if done else 0), fin, fp if done else None)
        order = sorted(alive, key=lambda d: (-fig[d][0], (fig[d][1] or math.inf) if done else 0,
                                             prev_rank.get(d, math.inf), NAMES[d], d))
        for i, d in enumerate(order):
            final.append((year, d, fig[d][1], fig[d][2], fig[d][0], i + 1, done and i == 0))
            totals[d] = fig[d][0]
            stage[d], finish_key[d] = L, (fig[d][1] if done else None)
            special.add(d)
    elif ended:
        for d in alive:
            totals[d] = FINAL_BASE if c == L - 1 else 1000 * (c + 2) + bonus.get(d, 0) + earned(d, R + 3 * c)
            stage[d] = c + 1
            special.add(d)
    # The table: later stages first, then (finalists and survivors of a reset) total, the finale's
    # finish, the rank in the driver's last round, name and id.
    inf = math.inf
    order = sorted(field, key=lambda d: (-stage[d], -totals[d] if d in special else inf,
                                         finish_key.get(d) or inf, last[d][2], NAMES[d], d))
    ordinal = {d: i + 1 for i, d in enumerate(order)}
    at = {i + 1: totals[d] for i, d in enumerate(order)}
    open_round = c < L and not ended
    line = c if open_round else (c + 1 if ended and c < L - 1 else None)
    table = []
    for d in order:
        k = ordinal[d]
        win = last[d][0] == min(c, L - 1) and last[d][3]
        dash = (line is None and k <= LADDER[L - 1]) or (open_round and win)
        margin = None
        if line is not None:
            adv, size = LADDER[line], LADDER[line - 1]
            ref = at.get(adv + 1) if k <= adv else at.get(adv) if k <= size else None
            margin = None if ref is None else totals[d] - ref
        cutoff = None if dash else margin
        table.append((year, d, k, totals[d], cutoff, "-" if dash else None if cutoff is None else str(cutoff)))
    return rounds, final, totals, table


def _sorted(rows):
    return sorted(rows, key=repr)


def test_rounds_match_the_rules(spark, season_root):
    got = playoffs.playoff_rounds(spark, season_root).select(
        "year", "round", "driver_id", "base", "race_points", "seed", "total", "win", "rank", "advanced")
    want = [row for y in SEASONS for row in _expected(y)[0]]
    assert want
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def test_finale_matches_the_rules(spark, season_root):
    got = playoffs.championship(spark, season_root).select(
        "year", "driver_id", "finish", "finish_points", "total", "ordinal", "champion")
    want = [row for y in SEASONS for row in _expected(y)[1]]
    assert {r[0] for r in want} == {2030, 2031}
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def test_table_totals_match_the_rules(spark, season_root):
    got = playoffs.playoff_standings(spark, season_root).select("year", "driver_id", "total").collect()
    want = {(y, d): t for y in SEASONS for d, t in _expected(y)[2].items()}
    assert {(r[0], r[1]): r[2] for r in got} == want


def _total(f, d, m):
    return sum(f["pts"](r) for r in f["elig"] if r["driver_id"] == d and r["n"] <= m)


def _expected_margins(year):
    """Margin to the playoff cut of every driver in the current standings ('-' once N > R or for winners)."""
    f = _facts(year)
    N, M, field, winners = f["N"], f["M"], f["field"], f["winners"]
    at_m = f["standings"](M)
    on_points = [d for d in field if d not in winners]
    last_in = max(on_points, key=at_m.index) if on_points else None
    outside = [d for d in f["cands"] if d not in field]
    first_out = outside[0] if outside else None
    out = []
    for i, d in enumerate(f["standings"](N)):
        via = "win" if d in winners else "points" if d in field else None
        total = _total(f, d, N)
        if N > R or via == "win":
            margin = None
        elif via == "points":
            margin = None if first_out is None else total - _total(f, first_out, M)
        else:
            margin = None if last_in is None else total - _total(f, last_in, M)
        text = "-" if (N > R or via == "win") else (None if margin is None else str(margin))
        out.append((year, d, i + 1, d in field, via, margin, text))
    return out


def _playoff_points_at(f, m):
    """Playoff points after race m (earned plus the bonus once the regular season is over there),
    positive totals only, ranked by total, then points position, name and id."""
    ordinal = {d: i + 1 for i, d in enumerate(f["standings"](m))}
    over = m > R or (m == R and f["finished"].get(R, False))
    bonus = f["bonus"] if over else {}
    drivers = {r["driver_id"] for r in f["elig"] if 1 <= r["n"] <= m} | set(bonus)
    tot = {d: f["earned"](d, m) + bonus.get(d, 0) for d in drivers}
    kept = sorted((d for d in drivers if tot[d] > 0),
                  key=lambda d: (-tot[d], ordinal.get(d, math.inf), NAMES[d], d))
    return [(d, tot[d], ordinal.get(d), i + 1) for i, d in enumerate(kept)]


def _expected_playoff_points(year):
    return [(year, *row) for row in _playoff_points_at(_facts(year), _facts(year)["N"])]


def _expected_playoff_points_delta(year):
    """Places gained in the playoff-points table since the race before; 'New' for new scorers."""
    f = _facts(year)
    N = f["N"]
    cur = [row[0] for row in _playoff_points_at(f, N)]
    has_prev = min(r["n"] for r in f["rows"]) <= N - 1
    prev = {row[0]: row[3] for row in _playoff_points_at(f, N - 1)}
    newcomers = [d for d in cur if d not in prev]
    out = []
    for i, d in enumerate(cur):
        before = prev[d] if d in prev else len(prev) + newcomers.index(d) + 1
        delta = (before - (i + 1)) or None if has_prev else None
        new = f["earned"](d, N) > 0 and f["earned"](d, N - 1) == 0
        out.append((year, d, delta, "New" if new else (None if delta is None else str(delta))))
    return out


def test_cutoff_margins_match_the_rules(spark, season_root):
    got = field.cutoff_margin(spark, season_root).select(
        "year", "driver_id", "ordinal", "in_field", "via", "margin", "margin_text")
    want = [row for y in SEASONS for row in _expected_margins(y)]
    assert any(r[5] is not None for r in want) and any(r[5] is not None and r[5] < 0 for r in want)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def test_playoff_points_rank_matches_the_rules(spark, season_root):
    got = field.playoff_points_rank(spark, season_root).select(
        "year", "driver_id", "total", "points_ordinal", "ordinal")
    want = [row for y in SEASONS for row in _expected_playoff_points(y)]
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def _expected_points_table(year):
    """The points table at the current race: order, tie labels, movement, gap to the leader, cells."""
    f = _facts(year)
    N = f["N"]
    cur = f["standings"](N)
    totals = {d: _total(f, d, N) for d in cur}
    has_prev = min(r["n"] for r in f["rows"]) <= N - 1
    prev = {d: i + 1 for i, d in enumerate(f["standings"](N - 1))} if has_prev else {}
    newcomers = [d for d in cur if d not in prev]
    margins = {row[1]: row[5] for row in _expected_margins(year)}
    out = []
    for i, d in enumerate(cur):
        tied = [j + 1 for j, x in enumerate(cur) if totals[x] == totals[d]]
        label = f"T-{min(tied)}" if len(tied) >= 2 else str(i + 1)
        before = prev.get(d, len(prev) + newcomers.index(d) + 1 if d in newcomers else None)
        delta = (before - (i + 1)) or None if has_prev else None
        behind = None if i == 0 else totals[d] - totals[cur[0]]
        cells = {}
        for r in f["elig"]:
            if r["driver_id"] == d:
                cells[r["n"]] = cells.get(r["n"], 0) + f["pts"](r)
        out.append((year, N, i + 1, label, delta, d, totals[d], behind, margins[d], tuple(sorted(cells.items()))))
    return out


def test_points_table_matches_the_rules(spark, season_root):
    got = reports.points_standings(spark, season_root).select(
        "year", "as_of", "ordinal", "position", "delta", "driver_id", "total", "behind", "cutoff", "race_points")
    got = [(*r[:9], tuple(sorted(r[9].items()))) for r in got.collect()]
    want = [row for y in SEASONS for row in _expected_points_table(y)]
    assert any(r[4] is not None for r in want)
    assert _sorted(got) == _sorted(want)


def test_playoff_points_delta_matches_the_rules(spark, season_root):
    got = field.playoff_points_delta(spark, season_root).select("year", "driver_id", "delta", "delta_text")
    want = [row for y in SEASONS for row in _expected_playoff_points_delta(y)]
    assert any(r[3] == "New" for r in want) and any(r[2] is not None for r in want)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def test_table_order_and_cutoff_match_the_rules(spark, season_root):
    got = playoffs.playoff_cutoff(spark, season_root).select(
        "year", "driver_id", "ordinal", "total", "cutoff", "cutoff_text")
    want = [row for y in SEASONS for row in _expected(y)[3]]
    assert any(r[5] == "-" for r in want) and any(r[4] is not None and r[4] < 0 for r in want)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)


def _expected_playoff_delta(year):
    """Places gained in the playoff table since the race before (newcomers behind the old table)."""
    n = SEASONS[year][0]
    cur = [(row[1], row[2]) for row in _expected(year)[3]]
    has_prev = n >= 2
    prev = {row[1]: row[2] for row in (_expected(year, n - 1)[3] if n >= 2 else [])}
    newcomers = [d for d, _ in cur if d not in prev]
    out = []
    for d, k in cur:
        before = prev[d] if d in prev else len(prev) + newcomers.index(d) + 1
        out.append((year, d, (before - k) or None if has_prev else None))
    return out


def test_playoff_delta_matches_the_rules(spark, season_root):
    got = playoffs.playoff_delta(spark, season_root).select("year", "driver_id", "delta")
    want = [row for y in SEASONS for row in _expected_playoff_delta(y)]
    assert any(r[2] is not None for r in want)
    assert _sorted(tuple(r) for r in got.collect()) == _sorted(want)

"""Transfers, forecasts that add up, level shifts and prices known on a day, by hand or by brute force; all rows are made up."""

import itertools
import math
import os
import random
from datetime import date, datetime

import numpy as np
import pytest

from demandgrid.functions.dates import period_labels
from demandgrid.model import TRAIN
from demandgrid.operators import prices, products, shifts, similarity, transfers
from demandgrid.plans import history
from demandgrid.streaming import silence


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_largest_shortage_is_served_from_the_largest_surplus(spark):
    stock = [(1, 7, 9, 0), (2, 7, 5, 0), (3, 7, 5, 0), (4, 7, 0, 8), (5, 7, 0, 8), (6, 7, 3, 9), (7, 7, 50, 0), (8, 7, 1, 1), (9, 7, 0, 99), (1, 8, 4, 0)]
    areas = [(i, "a", 1) for i in (1, 2, 3, 4, 5, 6, 8)] + [(7, None, 1), (9, "a", 2)]
    balance = transfers.stock_balance(
        spark.createDataFrame(stock, "LOC long, SKU long, on_hand long, target long"),
        spark.createDataFrame(areas, "_loc long, PLAZA string, REGION long"),
    )
    moved = transfers.transfers(balance)
    # 19 units of surplus for 22 units of shortage: store 6 asks for the least and gets what is left.
    expected = [(1, 4, 8), (1, 5, 1), (2, 5, 5), (3, 5, 2), (3, 6, 3)]
    assert rows(moved.select("from_loc", "to_loc", "units")) == expected
    assert rows(transfers.open_shortages(balance, moved)) == [(6, 7, 3), (9, 7, 99)]


def cheapest_division(cells, least):
    """Tries every division."""
    n = len(cells)
    price = 2 * math.log(n) * np.mean(np.diff(cells) ** 2.0) / 2
    divisions = []
    for cuts in range(n // least):
        for places in itertools.combinations(range(least, n - least + 1), cuts):
            parts = np.split(np.array(cells, float), places)
            if min(map(len, parts)) >= least:
                divisions.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + price * cuts, cuts, places))
    limit = min(divisions)[0] * (1 + 1e-9) + 1e-9
    return list(min((cuts, places) for cost, cuts, places in divisions if cost <= limit)[1])


def test_level_cuts_equal_trying_every_division():
    rng = np.random.default_rng(2)
    series = [rng.integers(0, 4, 15) + np.repeat(rng.integers(0, 9, 3), 5) for _ in range(60)]
    series += [[3] * 15, [0] * 7 + [9] * 8, [0, 9] * 7 + [0], [0] * 5 + [9] * 5 + [0] * 5]
    cells = np.array(series, float)
    expected = [cheapest_division(row, 3) for row in cells]
    assert shifts.level_cuts(cells, 3) == expected
    assert shifts.level_cuts(cells * 1000, 3) == expected
    assert any(expected) and not all(expected)


def test_level_shifts_name_the_week_and_both_means(spark):
    labels = period_labels(TRAIN)
    series = [(1, 7, *[2] * 20, *[30] * 32), (1, None, *[0] * 52), (2, None, *[5] * 48, *[50] * 4)]
    matrix = spark.createDataFrame(series, ", ".join(f"{c} long" for c in ["Loc", "Sku", *labels]))
    assert rows(shifts.level_shifts(matrix, TRAIN)) == [(1, 7, labels[20], 2.0, 30.0), (2, None, labels[48], 5.0, 50.0)]
    assert shifts.level_shifts(matrix.limit(0), TRAIN).count() == 0


def test_a_later_correction_changes_no_earlier_value(spark):
    d = [date(2024, 1, i) for i in range(1, 32)]
    issued = [datetime(2024, 1, i, 12) for i in range(1, 32)]
    listings = [(1, d[4], 10.0, issued[2]), (1, d[4], 20.0, issued[9]), (1, d[14], 5.0, issued[19]), (1, d[24], None, issued[19]), (2, d[4], 0.0, issued[0])]
    listings = spark.createDataFrame([*listings, listings[0]], "SKU long, VIGENTE_DESDE date, PRECIO double, PUBLICADO timestamp")
    sales = [(1, 1, d[i], 1) for i in (3, 4, 8, 9, 14, 19, 24)] + [(1, 1, d[9], -2), (1, 2, d[9], -3), (1, None, d[9], 4), (1, 1, None, 9), (1, 1, d[8], None)]
    found = prices.sales_value(spark.createDataFrame(sales, "Loc long, Sku long, Fecha date, Uni long"), listings)
    assert sorted(map(tuple, found.collect())) == [
        (1, d[3], 0.0, 0.0, 1), (1, d[4], 10.0, 0.0, 0), (1, d[8], 10.0, 0.0, 0), (1, d[9], 20.0, 40.0, 7),
        (1, d[14], 20.0, 0.0, 0), (1, d[19], 5.0, 0.0, 0), (1, d[24], 0.0, 0.0, 1),
    ]


def test_moves_and_corrections_of_store_areas(spark):
    d, at = [date(2024, i, 1) for i in range(1, 8)], [datetime(2024, i, 1) for i in range(1, 8)]
    listed = [(1, 1, "Norte ", d[0], at[0]), (1, 1, "NORTE", d[1], at[1]), (1, 2, "Sur", d[2], at[2]), (1, 1, "Sur", d[2], at[4]), (1, None, "", d[5], at[5])]
    listings = spark.createDataFrame(listed, "LOC long, REGION long, PLAZA string, VIGENTE_DESDE date, PUBLICADO timestamp")
    areas = history.dated_areas(listings)
    assert rows(history.moves(areas)) == [(1, d[2], 1, "NORTE", 1, "SUR"), (1, d[5], 1, "SUR", None, None)]
    assert rows(history.corrected_listings(listings)) == [listed[2]]
    sales = spark.createDataFrame([(1, 7, date(2023, 12, 31), 1), (1, 7, d[1], 2), (1, 7, d[3], 4), (1, 7, d[6], 8)], "Loc long, Sku long, Fecha date, Uni long")
    expected = [("plaza", 1, "NORTE", 7, d[1], 2), ("plaza", 1, "SUR", 7, d[3], 4), ("region", 1, None, 7, d[1], 2), ("region", 1, None, 7, d[3], 4)]
    assert rows(history.moving_area_series(sales, areas)) == expected


def test_codes_with_alike_descriptions_share_a_master(spark):
    rng = random.Random(1)
    stock = [f"w{i}" for i in range(14)]
    texts = [rng.sample(stock, rng.randrange(1, 12)) for _ in range(300)]
    texts += [[*t, "extra"] for t in texts[:40]] + [[w.upper() for w in t[::-1]] for t in texts[40:60]]
    rows_ = [(i, "  ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, "  "), (0, "second listing of the first code"), (902, "SECOND listing of the first code code")]
    links = products.linked_codes(spark.createDataFrame(rows_, "SKU long, DESCRIPCION string")).collect()
    sets = [(i, frozenset((t or "").lower().split())) for i, t in rows_]
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9:
            group[max(root(i), root(j))] = min(root(i), root(j))
    catalog = spark.createDataFrame(rows_, "SKU long, DESCRIPCION string")
    found = {r["SKU"]: r["master_sku"] for r in products.master_codes(catalog, products.linked_codes(catalog)).collect()}
    assert found == {i: root(i) for i in group}
    assert found[902] == 0 and all(0.8 <= r["share"] <= 1 for r in links)


def test_silences_survive_stops_and_end_with_the_next_load(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "loads"), os.path.join(scratch_dir, "watch")
    schema = "Loc long, Sku long, Fecha date, Uni long, loaded_at timestamp_ntz"

    def land(*loads):
        table = spark.createDataFrame([(store, None, None, None, datetime(2024, 3, day, 3)) for store, day in loads], schema)
        table.coalesce(1).write.mode("append").parquet(source)
        silence.watch_stores(spark, source, out)
        return rows(silence.silences(spark, out))

    d = {day: date(2024, 3, day) for day in range(1, 32)}
    assert land((1, 1), (1, 1), (2, 1), (1, 8), (3, 2)) == [(2, d[2], None, 7)]
    assert land((1, 9), (3, 10)) == [(2, d[2], None, 9), (3, d[3], d[10], 7)]
    assert land((2, 12), (1, 17)) == [(1, d[10], d[17], 7), (2, d[2], d[12], 10), (3, d[11], None, 7), (3, d[3], d[10], 7)]
    silence.watch_stores(spark, source, out)
    assert len(rows(silence.silences(spark, out))) == 4


@pytest.mark.parametrize("block_stores", [2, 100])
def test_similar_stores_are_the_same_in_any_blocks(spark, block_stores):
    sold = {1: {1, 2, 3, 4}, 2: {1, 2, 3}, 3: {3, 4}, 4: {9}, 5: {1, 2, 3}, 6: {9, 4}}
    table = spark.createDataFrame([(loc, sorted(products)) for loc, products in sold.items()], "Loc long, products array<long>")
    expected = []
    for loc, products in sold.items():
        scores = [(-len(products & other) / len(products | other), code) for code, other in sold.items() if code != loc and products & other]
        expected += [(loc, i + 1, code, -score) for i, (score, code) in enumerate(sorted(scores)[:2])]
    assert rows(similarity.most_similar(table, k=2, block_stores=block_stores)) == sorted(expected, key=repr)


def test_current_assortments_end_with_the_last_sale(spark):
    sales = [(1, 7, date(2024, 3, 1), 0), (1, 7, date(2024, 3, 28), -2), (1, 8, date(2024, 2, 29), 5), (2, None, date(2024, 3, 28), 1), (3, 9, None, 1)]
    table = spark.createDataFrame(sales, "Loc long, Sku long, Fecha date, Uni long")
    assert rows(similarity.current_assortments(table)) == [(1, [7])]
    assert rows(similarity.most_similar(similarity.current_assortments(table.limit(0)))) == []

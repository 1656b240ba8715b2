"""Forecasts, recommendations and exchange rates against plain Python on small made-up carts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from lakeprep.plans.exchange import complete_usd_amounts
from lakeprep.plans.forecast import FACTORS, weekly_cart_forecast

MONDAY = dt.date(2024, 1, 1)
FACTS = "id long, id_cliente long, provincia string, fecha date, pagado boolean"


def test_forecast_matches_a_plain_average_and_beats_repeating(spark):
    rng, rows, counts = random.Random(4), [], defaultdict(Counter)
    for week in range(14):
        for province, most in (("NORTE", 9), ("SUR", 2)):
            for _ in range(rng.randrange(most)):
                day = MONDAY + dt.timedelta(days=7 * week + rng.randrange(7))
                rows.append((len(rows), 5, province, day, True))
                counts[province][week] += 1
    last = MONDAY + dt.timedelta(days=7 * 14 - 1)
    rows += [(9001, 5, "NORTE", last, True), (9002, 5, "ESTE", last + dt.timedelta(days=2), True)]  # ESTE: only in the unfinished week
    rows += [(9003, 5, "SUR", last, False), (9004, 5, None, last, True), (9005, 5, "SUR", None, True)]
    counts["NORTE"][13] += 1
    counts["ESTE"] = Counter()
    found = weekly_cart_forecast(spark.createDataFrame(rows, FACTS))

    def expected(province, origin, factor):
        weights = [factor ** (origin - w) for w in range(origin + 1)]
        return sum(counts[province][w] * x for w, x in enumerate(weights)) / sum(weights)

    def error(factor):
        squares = [
            (expected(p, t - h, factor) - counts[p][t]) ** 2 for p in counts for t in range(6, 14) for h in range(1, 5) if t >= h
        ]
        return (sum(squares) / len(squares)) ** 0.5

    assert found.error == pytest.approx(min(map(error, FACTORS))) and found.repeating_error == pytest.approx(error(0.0))
    assert found.error <= found.repeating_error
    got = {(r.provincia, r.semana): r.carritos_est for r in found.carts.collect()}
    weeks = [MONDAY + dt.timedelta(days=7 * w) for w in range(14, 18)]
    assert got == {(p, w): pytest.approx(expected(p, 13, found.factor)) for p in counts for w in weeks}


def test_forecast_without_a_full_week(spark):
    for rows in ([], [(1, 5, "SUR", MONDAY, True)]):
        assert weekly_cart_forecast(spark.createDataFrame(rows, FACTS)).carts.count() == 0


def _offers(found):
    offers = defaultdict(list)
    for r in found.offers.orderBy("id_cliente", "puesto").collect():
        offers[r.id_cliente].append(r.id_articulo)
        assert r.puesto == len(offers[r.id_cliente])
    return offers


def test_missing_amounts_take_the_rate_of_the_day_or_before(spark):
    columns = (
        "id long, estado_fecha long, estado_pago long, estado long, fecha_pago long, monto double, id_cliente long, "
        "id_articulo_ppal long, id_campania long, id_fpago long, monto_DLS double, cantidad long, fecha_unix long, provincia string, courier string"
    )

    def cart(i, day, monto, usd, version=1):
        return (i, version, 1, 1, None, monto, 1, 1, 1, 1, usd, 1, None if day is None else day * 86_400, None, None)

    rows = [cart(1, 3, 10.0, 1.0), cart(2, 3, 30.0, 2.0), cart(2, 3, 30.0, 2.0), cart(3, 5, 80.0, 4.0), cart(4, 5, 0.0, 4.0)]
    rows += [cart(10, 2, 7.0, None), cart(11, 3, 25.0, None), cart(12, 4, 25.0, None), cart(13, 9, 0.0, None), cart(14, None, 5.0, None)]
    rows += [cart(15, 5, None, None), cart(16, 5, 3.0, None), cart(16, 5, 40.0, 2.0, version=2)]
    got = {r.id: (r.cambio, r.usd_est) for r in complete_usd_amounts(spark.createDataFrame(rows, columns)).collect()}
    day3 = median([10.0, 15.0])
    assert got == {10: (None, None), 11: (day3, 25 / day3), 12: (day3, 25 / day3), 13: (20.0, 0.0), 14: (None, None)}

"""Multi-key inserts and typed numbers on small made-up rows."""

from decimal import Decimal

import pytest

from tablewarden.operators import changes


@pytest.mark.parametrize("links", [4, 50])
def test_chain_of_conflicts_is_settled_in_order(spark, links):
    target = spark.createDataFrame([("taken", "x")], "login STRING, fio STRING")
    batch = spark.createDataFrame([(i, f"l{i // 2}", f"f{(i + 1) // 2}") for i in range(links)] + [(99, "taken", "new"), (100, None, None)],
                                  "ord INT, login STRING, fio STRING")
    got = {r["ord"] for r in changes.insert_if_absent_any(target, batch, [["login"], ["fio"]], "ord").collect()}
    assert got == {*range(0, links, 2), 100}


def test_long_decimals_are_rounded_once(spark):
    texts = ["0.00499999999999999999999999999999999", "0.005", "-1.005", "2.", " +.125 ", "0" * 40 + "1.5", "10000", "1e2"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = [r[0] for r in rows.orderBy("i").select(changes.parse_decimal(rows["t"])).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-1.01"), Decimal("2.00"), Decimal("0.13"), Decimal("1.50"), None, None]


def test_a_long_chain_of_conflicts(spark):
    # Each row shares its login with the one before and its person with the one after, so every other row fits.
    rows = [(n, f"login{n // 2}", f"person{(n + 1) // 2}") for n in range(400)] + [(1000 + n, "shared", f"other{n}") for n in range(300)]
    batch = spark.createDataFrame(rows, "ord LONG, login STRING, fio STRING")
    got = {r["ord"] for r in changes.insert_if_absent_any(batch.limit(0), batch, [["login"], ["fio"]], "ord").collect()}
    assert got == {*range(0, 400, 2), 1000}

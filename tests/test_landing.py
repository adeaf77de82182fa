"""What jobs write: a rerun replaces what it covers, and readers see all tables of a run or none."""

import datetime as dt

import pytest

from opsledger.plans import spend, stock
from opsledger.sources.published import publish, read_published
from opsledger.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 3, 4)


@pytest.fixture
def landing(spark, tmp_path):
    """Writes small made-up tables into a data folder of their own."""

    def write(name, **tables):
        for table in SCHEMAS:
            spark.createDataFrame(tables.get(table, []), SCHEMAS[table]).write.parquet(str(tmp_path / name / f"{table}.parquet"))
        return str(tmp_path / name)

    return write


def _charge(i, day, cents):
    return (i, day, None, "SHOP", (cents, "USD"), None)


def test_spend_lands_by_date(spark, landing, tmp_path):
    first = landing("one", card_pages=[(1, 1, DAY, None, [_charge("a", "2025-03-01", 100), _charge("b", "2025-03-02", 200),
                                                                      _charge("c", "soon", 300)])])
    second = landing("two", card_pages=[(2, 1, DAY, None, [_charge("d", "2025-03-02", 400)])])
    path = str(tmp_path / "out")
    assert spend.land_spend_transactions(spark, first, path).count() == 2
    assert read_published(spark, f"{path}/rejects")["rejects"].collect() == [(1, "card", "bad_date", 1)]
    found = spend.land_spend_transactions(spark, second, path)
    assert sorted((r.txn_date.day, r.txn_id) for r in found.collect()) == [(1, "a"), (2, "d")]
    assert read_published(spark, f"{path}/rejects")["rejects"].count() == 0


def test_stock_files_land_by_report_date(spark, landing, tmp_path):
    def file(i, feed, day, header):
        return (i, 1, feed, f"x-2025-03-0{day}.csv", "Items Status", "a@b", DAY, header)

    status, shipped = ["Item #", "Qty"], ["Item #", "Shipped QTY"]
    first = landing("one", inventory_files=[file(1, "status", 1, status), file(2, "status", 2, status), file(3, "shipped", 1, shipped),
                                            file(4, "shipped", 2, shipped), file(5, "shipped", 2, None)],
                    inventory_lines=[(i, 1, ["7", str(i)]) for i in range(1, 5)])
    second = landing("two", inventory_files=[file(6, "status", 2, status), file(7, "shipped", 2, shipped)],
                     inventory_lines=[(6, 1, ["7", "6"]), (7, 1, ["7", "7"])])
    for folder, snapshots, lines in ((first, [1, 2], [3, 4]), (second, [1, 6], [3, 7])):
        assert sorted(r.file_id for r in stock.land_stock_snapshots(spark, folder, str(tmp_path / "s")).collect()) == snapshots
        assert sorted(r.file_id for r in stock.land_stock_flows(spark, folder, str(tmp_path / "f")).collect()) == lines
    manifest = stock.read_flow_manifest(spark, str(tmp_path / "f"))
    assert sorted((r.file_id, r.parsed, r.accepted) for r in manifest.collect()) == [(3, True, True), (7, True, True)]


def test_closes_replace_only_their_own_company_and_month(spark, sf0001, tmp_path):
    path = str(tmp_path / "closes")
    assert stock.read_closes(spark, path).count() == 0
    found = stock.month_end_close(spark, sf0001, path).collect()
    other = spark.createDataFrame([found[0]], stock.CLOSES).selectExpr("-1L AS company_id", "* EXCEPT (company_id)")
    stock.write_closes(other, path)
    again = stock.month_end_close(spark, sf0001, path).collect()
    assert len(again) == len(found) + 1 and set(found) < set(again)


def test_health_is_saved_with_rounded_burn(spark, sf0001, tmp_path):
    health = stock.inventory_health(spark, sf0001, str(tmp_path / "h"))
    saved = spark.read.parquet(str(tmp_path / "h"))
    assert saved.count() == health.count()
    assert saved.where("burn != bround(burn, 1)").count() == 0 and saved.where("burn > 0").count() > 0


def test_position_is_published_with_its_side_tables(spark, sf0001, tmp_path):
    path = str(tmp_path / "position")
    assert stock.inventory_position(spark, sf0001, path).count() > 0
    tables = read_published(spark, path)
    assert set(tables) == {"position", "accessories", "grades", "repair_queue", "valuation"}
    assert all(df.count() > 0 for df in tables.values())
    assert {r.condition for r in tables["valuation"].select("condition").distinct().collect()} == {"new", "open_box", "warranty"}
    sellable = tables["valuation"].where("condition != 'warranty'").groupBy("company_id").sum("units").collect()
    assert {r.company_id: r[1] for r in sellable} == {r.company_id: r.sellable_units for r in tables["position"].collect()}


def test_readers_see_a_whole_run_or_the_one_before(spark, tmp_path):
    path, numbers = str(tmp_path), [spark.range(n) for n in range(4)]
    publish(spark, {"a": numbers[1], "b": numbers[2]}, path)
    with pytest.raises(AttributeError):
        publish(spark, {"a": numbers[3], "b": None}, path)  # stops between its tables
    assert {name: df.count() for name, df in read_published(spark, path).items()} == {"a": 1, "b": 2}
    publish(spark, {"b": numbers[3]}, path)
    assert {name: df.count() for name, df in read_published(spark, path).items()} == {"b": 3}

"""Loading nominations and checking integrity, against plain-Python rules."""

import datetime as dt
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatwise import jobs
from seatwise.operators.ids import assign_ids, with_max
from seatwise.sources import nominations, published
from seatwise.sources.extracts import read_extract
from tests.compare import data_dir

FIELDS = ["last_name", "first_name", "birth_year", "district", "party", "election_date",
          "list_position", "state_code"]


def _rows(path, table):
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def _expected_status(path):
    elections = {r["date"]: r["election"] for r in _rows(path, "elections")}
    districts = _rows(path, "districts")
    ids = {r["district"] for r in districts}
    codes = {r["state_code"] for r in districts}
    out = {}
    for raw in _rows(path, "nominations"):
        f = {k: (raw[k] or "").strip() for k in FIELDS}
        try:
            day = dt.date.fromisoformat(f["election_date"]) \
                if re.fullmatch(r"\d{4}-\d{2}-\d{2}", f["election_date"]) else None
        except ValueError:
            day = None
        lp = f["list_position"]
        if day not in elections:
            s = "date"
        elif not re.fullmatch(r"\d{1,4}", f["birth_year"]):
            s = "birth_year"
        elif f["district"] and not (re.fullmatch(r"\d+", f["district"])
                                    and int(f["district"]) in ids):
            s = "district"
        elif f["state_code"] and f["state_code"] not in codes:
            s = "state"
        elif lp and (not re.fullmatch(r"\d+", lp) or not f["party"] or not f["state_code"]):
            s = "list"
        elif not f["district"] and not lp:
            s = "empty"
        else:
            s = "ok"
        out[tuple(f[k] for k in FIELDS)] = (s, elections.get(day))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nomination_statuses_and_ids(spark, scale):
    path = data_dir(scale)
    rows = jobs.nomination_load(spark, path).collect()
    expected = _expected_status(path)
    got = {(r.last_name, r.first_name, r.birth_year, r.district, r.party_name, r.election_date,
            r.list_position, r.state_code): (r.status, r.election) for r in rows}
    assert got == expected
    parties = {r["name"]: r["party"] for r in _rows(path, "parties")}
    top_party = max(parties.values())
    people = {}
    for r in _rows(path, "candidates"):
        people.setdefault((r["first_name"], r["last_name"], r["birth_year"]), r["candidate"])
    top_person = max(r["candidate"] for r in _rows(path, "candidates"))
    new_ids = {}
    for r in rows:
        if r.party_name:
            assert r.party == parties.get(r.party_name, r.party)
            assert r.party_name in parties or r.party > top_party
        if re.fullmatch(r"\d{1,4}", r.birth_year):
            key = (r.first_name, r.last_name, int(r.birth_year))
            if key in people:
                assert r.candidate == people[key]
            else:
                assert r.candidate > top_person
                assert new_ids.setdefault(key, r.candidate) == r.candidate
        else:
            assert r.candidate is None
    assert len(set(new_ids.values())) == len(new_ids)


def test_new_parties(spark):
    path = data_dir("odd")
    got = jobs.load_parties(spark, path).collect()
    known = {r["name"] for r in _rows(path, "parties")}
    names = {(r["party"] or "").strip() for r in _rows(path, "nominations")} - {""} - known
    assert {r.name for r in got} == names
    top = max(r["party"] for r in _rows(path, "parties"))
    assert all(r.party > top for r in got) and len({r.party for r in got}) == len(got)


def test_party_lists_and_nomination_records(spark):
    path = data_dir("sf0.01")
    status = _expected_status(path)
    districts = _rows(path, "districts")
    code_state = {r["state_code"]: r["state"] for r in districts}
    lists = jobs.load_party_lists(spark, path).collect()
    want = {(e, code_state[k[7]], k[4]) for k, (s, e) in status.items()
            if k[7] and e is not None and k[7] in code_state and k[4]}
    assert {(r.election, r.state, r.party_name) for r in lists} == want
    assert len({r.list_id for r in lists}) == len(lists)
    records = jobs.load_nominations(spark, path).collect()
    want_records = set()
    for k, (s, e) in status.items():
        if s != "ok":
            continue
        last, first, by, dist, party, _, pos, code = k
        if dist:
            want_records.add(("candidacy", e, first, last, int(by), party, int(dist), None, None))
        if pos and party and code:
            want_records.add(("list_place", e, first, last, int(by), party, None,
                              code_state[code], int(pos)))
    assert {tuple(r) for r in records} == want_records


def test_geography(spark):
    rows = jobs.load_geography(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 16 and not any(r.conflict for r in rows)
    assert sum(r.districts for r in rows) == 299


def test_integrity_report_counts_planted_faults(spark, tmp_path):
    src = data_dir("sf0.001")
    for t in ["elections", "districts", "parties", "candidates", "candidacies", "list_entries",
              "first_votes", "second_votes", "voters", "tokens"]:
        table = pq.read_table(f"{src}/{t}.parquet")
        rows = table.to_pylist()
        # Faults made up for the test:
        if t == "districts":
            rows.append(dict(rows[0]))                        # repeated key
        if t == "parties":
            rows[1]["name"] = "X" * 31                        # name too long
        if t == "candidacies":
            rows[0]["candidate"] = 10**12                     # unknown candidate
        if t == "voters":
            rows[0]["first_name"] = None                      # missing name
            rows[1]["gender"] = "fm"                          # too long
        pq.write_table(pa.Table.from_pylist(rows, schema=table.schema), tmp_path / f"{t}.parquet")
    got = {(r.table, r.rule, r.columns): r.violations
           for r in jobs.integrity_report(spark, str(tmp_path)).collect()}
    baseline = {(r.table, r.rule, r.columns): r.violations
                for r in jobs.integrity_report(spark, src).collect()}
    planted = {("districts", "duplicate_key", "district"): 1,
               ("parties", "too_long", "name"): 1,
               ("candidacies", "missing_reference", "candidate"): 1,
               ("voters", "null", "first_name"): 1,
               ("voters", "too_long", "gender"): 1}
    for key, n in planted.items():
        assert got.get(key, 0) - baseline.get(key, 0) == n, key


def test_roll_changes_law(spark):
    path = data_dir("sf0.01")
    rows = jobs.roll_changes(spark, path).collect()
    assert all(r.net == r.added - r.removed and (r.added or r.removed) for r in rows)
    assert all(r.election >= 2 for r in rows)


def test_ids_of_many_loads(spark):
    """Twenty loads in a row get dense ids that nobody has."""
    known = spark.createDataFrame([("p", 5)], "name string, party int")
    for load in range(20):
        fresh = spark.createDataFrame([(f"n{load}-{i}",) for i in range(30)], "name string")
        rows = assign_ids(with_max(fresh, known, "party"), ["name"], F.col("_base"), "party", "int")
        first, again = (sorted((r.name, r.party) for r in rows.collect()) for _ in range(2))
        top = 5 + 30 * load
        assert first == again and sorted(p for _, p in first) == list(range(top + 1, top + 31))
        known = spark.createDataFrame(first, "name string, party int")


def test_dirty_nominations(spark):
    """Rows made up for the test: tabs around a name, a list position beyond an int."""
    names = ["last_name", "first_name", "birth_year", "district", "party", "election_date", "list_position",
             "state_code"]
    raw = spark.createDataFrame([("A", "B\t", "1980", "", "\tP\n", "2030-01-06", "99999999999", "XX"),
                                 ("A", "B", "1980", "1", "P", "2030-01-06", "", "")], names)
    elections = spark.createDataFrame([(4, dt.date(2030, 1, 6))], "election int, date date")
    districts = spark.createDataFrame([(1, "D", 1, "X", "XX")],
                                      "district int, name string, state int, state_name string, state_code string")
    parties = spark.createDataFrame([(1, "P", None)], "party int, name string, is_minority boolean")
    assert nominations.new_parties(raw, parties).count() == 0
    good, bad = nominations.load_nominations(raw, elections, districts)
    assert [r.kind for r in good.collect()] == ["candidacy"]
    assert [r.status for r in bad.collect()] == ["list"]


def test_quoted_line_break(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"one\ntwo",3\n')
    assert [tuple(r) for r in read_extract(spark, str(tmp_path / "x.csv"), ["a", "b"]).collect()] == [("one\ntwo", "3")]


def _folder(tmp_path, name, edit):
    """The smallest tables with their nominations changed by ``edit``."""
    src, out = data_dir("sf0.001"), tmp_path / name
    out.mkdir()
    for t in ["elections", "districts", "parties", "candidates", "candidacies", "list_entries", "nominations"]:
        table = pq.read_table(f"{src}/{t}.parquet")
        if t == "nominations":
            table = pa.Table.from_pylist([edit(r) for r in table.to_pylist()], schema=table.schema)
        pq.write_table(table, out / f"{t}.parquet")
    return str(out)


def test_loads_can_be_repeated_and_follow_each_other(spark, tmp_path):
    # the second extract is made up for the test: other people for other parties
    one = _folder(tmp_path, "one", lambda r: r)
    two = _folder(tmp_path, "two", lambda r: r | {"last_name": f"New {r['last_name']}", "party": r["party"] and f"Q{r['party']}"})
    out = str(tmp_path / "out")

    def tables():
        return {t: sorted(map(str, spark.read.parquet(f"{out}/{t}").drop("load").collect()))
                for t in ("parties", "candidates", "party_lists", "candidacies", "list_entries")}

    jobs.nomination_load(spark, one, out)
    first = tables()
    jobs.nomination_load(spark, one, out)
    assert tables() == first
    jobs.nomination_load(spark, two, out)
    both = tables()
    jobs.nomination_load(spark, one, out)
    jobs.nomination_load(spark, two, out)
    assert tables() == both
    for table, key in (("parties", "party"), ("candidates", "candidate"), ("party_lists", "list_id")):
        ids = [r[0] for r in spark.read.parquet(f"{out}/{table}").select(key).collect()]
        assert len(set(ids)) == len(ids) > len(first[table])


def test_parties_with_one_name_count_once(spark):
    """Two parties made up for the test share a name."""
    names = ["last_name", "first_name", "birth_year", "district", "party", "election_date", "list_position", "state_code"]
    raw = spark.createDataFrame([("A", "B", "1980", "1", "P", "2030-01-06", "", "")], names)
    elections = spark.createDataFrame([(4, dt.date(2030, 1, 6))], "election int, date date")
    districts = spark.createDataFrame([(1, "D", 1, "X", "XX")],
                                      "district int, name string, state int, state_name string, state_code string")
    parties = spark.createDataFrame([(7, "P", None), (3, "P", None)], "party int, name string, is_minority boolean")
    people = spark.createDataFrame([], "candidate long, first_name string, last_name string, birth_year smallint")
    rows = nominations.nomination_load(raw, elections, districts, parties, people).collect()
    assert [r.party for r in rows] == [3]


def test_published_sheets(spark, tmp_path):
    """Sheets made up for the test, with other columns in each."""
    (tmp_path / "1.csv").write_text('district,"A, B_S1",A_S1Prev,Others_S1,Valid_S1,"A, B_S2",Gone_S2,Invalid_S2\n7,5,9,7, 12 ,3,2,\n8,1,,2,3,,,4\n')
    (tmp_path / "2.csv").write_text("Invalid_S1,district,C_S1\n6,7,4\n")
    parties = spark.createDataFrame([(5, "A, B"), (2, "A, B"), (3, "C")], "party int, name string")
    stand = spark.createDataFrame([(1, 11, 7, 5), (1, 10, 7, 2), (1, 21, 7, None), (1, 20, 7, None), (1, 22, 7, None)],
                                  "election int, candidate long, district int, party int")
    counts = published.read_sheets(spark, {1: str(tmp_path / "1.csv"), 2: str(tmp_path / "2.csv")}, parties)
    votes = published.assign_votes(counts, stand, parties)
    found = {tuple(r) for r in votes.collect()}
    assert found == {
        (1, 7, "first", False, 10, 5), (1, 7, "first", False, 20, 3), (1, 7, "first", False, 21, 2),
        (1, 7, "first", False, 22, 2), (1, 7, "second", False, 2, 3), (1, 7, "second", False, 0, 2),
        (1, 8, "first", False, 0, 3), (1, 8, "second", True, 0, 4), (2, 7, "first", True, 0, 6), (2, 7, "first", False, 0, 4)}
    published.store_votes(votes, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/first_votes")).filter("candidate = 20").count() == 3
    (tmp_path / "3.csv").write_text("district,C_S1\n7,4x\n")
    with pytest.raises(Exception, match="no count, district 7"):
        published.read_sheets(spark, {3: str(tmp_path / "3.csv")}, parties).collect()

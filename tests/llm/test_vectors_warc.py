import gzip
import io
from collections import Counter

import numpy as np
import pytest

from lakeq.llm import vectors, warc


def brute_force(rows, threshold=0.9):
    usable = {i: np.array(v, dtype=float) for i, v in rows
              if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)}
    ids = sorted(usable)
    unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    least = np.array(ids)
    for _ in ids:
        least = np.minimum(least, np.where(linked, least[None, :], 1 << 60).min(axis=1))
    found = {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), least, strict=True)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


@pytest.mark.parametrize("block", [1024, 50])
def test_links_equal_brute_force(spark, block):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 20))
    rows = [(i, (centres[i % 30] + draw.standard_normal(20) * (0.1 + i % 7 * 0.04)).astype(float).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)] + [(1100, [x * 5 for x in rows[3][1]])]
    odd = [None, [], [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [float("inf")] * 20]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, vector string")
    out = vectors.linked_vectors(df, rules=vectors.IndexRules(block=block)).collect()
    got, expected = {r.vec_id: (r.n_links, r.component_id) for r in out}, brute_force(rows)
    assert len(out) == len(rows)
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in expected.values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)


def test_vectors_of_rare_lengths_link_too(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(60)] + [(60, [1.0, 2.0, 3.0]), (61, [2.0, 4.0, 6.0])]
    rows += [(62, [1.0, 2.0, 3.0, 0.0]), (63, [3.0]), (64, [0.5]), (65, [1.0, 2.0, 3.0, 0.001])]
    out = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = {}
    for length in {len(v) for _, v in rows}:
        expected |= brute_force([(i, v) for i, v in rows if len(v) == length])
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == expected and expected[61] == (1, 60)


def test_tables_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vectors.linked_vectors(spark.createDataFrame([], schema)).collect() == []
    only = vectors.linked_vectors(spark.createDataFrame([(1, None), (2, [0.0, 0.0])], schema)).collect()
    assert {tuple(r) for r in only} == {(1, 0, 1, True), (2, 0, 2, True)}


def test_pages_come_back_from_archives(spark, workdir):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, "http://b/", None), (3, None, "<p>é</p>"), (4, "http://c/", ""),
             (5, "http://d/", "WARC/1.1\r\n\r\nnot a record\r\n\r\n" * 9), (6, "http://e/", "ab" * 2_000_000), (None, "http://f/", "ü"),
             (None, "http://g/", "<p>é</p>"), (3, None, "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/streams")
    index = warc.normalise_archives(spark, f"{workdir}/streams", f"{workdir}/archives")
    records = warc.read_records(index, workdir).collect()
    kinds = Counter((r.record_id, r.type, r.refers_to) for r in records)
    urn = "<urn:page:{}>".format
    assert kinds == Counter({
        (urn(1), "revisit", urn(3)): 1, (urn(3), "response", None): 2, (urn(""), "revisit", urn(3)): 1,
        (urn(2), "revisit", urn(4)): 1, (urn(4), "response", None): 1, (urn(5), "response", None): 1,
        (urn(6), "response", None): 1, (urn(""), "response", None): 1})
    bodies = {r.record_id: bytes(r.payload).decode() for r in records if r.type == "response" and r.record_id != urn("")}
    assert bodies == {urn(3): pages[2][2], urn(4): "", urn(5): pages[4][2], urn(6): pages[5][2]}
    assert {r.payload_bytes for r in records if r.record_id == urn(1)} == {len("<p>é</p>".encode())}
    assert {r.target_uri for r in records if r.record_id == urn(1)} == {"http://a/X:y"}


def test_files_of_a_lost_task_are_not_read(spark, workdir, monkeypatch):
    pages = spark.createDataFrame([(i, "http://a/", f"page {i}") for i in range(6)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{workdir}/streams")
    store, folder = warc._open(f"{workdir}/archives")
    store.create_dir(folder, recursive=True)
    source = next(f.path for f in store.get_file_info(warc.fs.FileSelector(warc._open(f"{workdir}/streams")[1])) if f.path.endswith(".gz"))

    class Lost(Exception):
        pass

    def lose(*_):
        raise Lost

    # The task is lost once both of its files are written, before they get their names.
    monkeypatch.setattr(warc, "_open", lambda uri: (type("Store", (), {
        "create_dir": store.create_dir, "open_input_stream": store.open_input_stream, "open_output_stream": store.open_output_stream,
        "move": staticmethod(lose)})(), uri))
    with pytest.raises(Lost):
        warc.normalise_file(source, folder)
    monkeypatch.undo()
    index = warc.normalise_archives(spark, f"{workdir}/streams", f"{workdir}/archives")
    assert Counter(r.record_id for r in warc.read_records(index, workdir).collect()) == Counter(f"<urn:page:{i}>" for i in range(6))


@pytest.mark.parametrize("members", [False, True])
def test_every_record_becomes_a_member_of_its_own(members):
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {n}\r\n\r\n{'z' * n}\r\n\r\n".encode() for n in (0, 5, 3_000_000)]
    whole = b"".join(map(gzip.compress, records)) if members else gzip.compress(b"".join(records))
    sink = io.BytesIO()
    places = list(warc.split_members(io.BytesIO(whole), sink))
    data = sink.getvalue()
    assert [gzip.decompress(data[p["offset"]:p["offset"] + p["length"]]) for p in places] == records
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.split_members(io.BytesIO(gzip.compress(records[1][:-6])), io.BytesIO()))

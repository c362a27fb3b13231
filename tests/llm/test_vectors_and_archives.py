"""Vector operators against brute force, and archives against their own round trip."""

import gzip

import numpy as np
import pyarrow as pa

from laptrace.llm import archives, vector_duplicates, vector_search


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16))
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(base)]
    rows += [(1000 + n, (2 * v + 0.1 * rng.standard_normal(16)).tolist(), n % 2) for n, v in enumerate(base[:60])]
    rows += [(2000 + n, base[0].tolist(), 0) for n in range(30)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return spark.createDataFrame(rows + [(3000 + n, v, 0) for n, v in enumerate(odd)] + [(3100, base[0].tolist(), None)],
                                 "vec_id long, embedding array<double>, label int"), rows


def test_links_equal_brute_force(spark):
    table, rows = vectors(spark)
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    label = np.array([k for _, _, k in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    found = {r["vec_id"]: r for r in vector_duplicates.vector_duplicates(spark, table).collect()}
    assert len(found) == table.count()
    assert [found[i]["n_links"] for i, _, _ in rows] == (linked.sum(axis=1) - 1).tolist()
    assert found[2005]["component_id"] == 0 and found[3000]["kept"] and found[3100]["n_links"] == 0


def test_nearest_vectors(spark):
    table, rows = vectors(spark)
    ids, data = np.array([i for i, _, _ in rows] + [3100]), np.array([v for _, v, _ in rows] + [rows[0][1]])
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    for query in {r["query_id"] for r in found}:
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        scores = (data * data[ids == query][0]).sum(axis=1)
        best = [int(ids[n]) for n in np.lexsort([ids, -scores]) if ids[n] != query][:20]
        assert [r["vec_id"] for r in own] == best


def test_unusable_vectors_in_any_form():
    """Lists and Arrow's arrays, of integers too; only the last vector is whole, finite and not zero."""
    rows = [None, [], [0, 0], [1, None], [None, None], [1, 2]]
    for kind in (pa.float32(), pa.float64(), pa.int64()):
        for form in (rows, pa.array(rows, pa.list_(kind)).to_numpy(zero_copy_only=False)):
            found = [vector_duplicates.usable_vector(values) for values in form]
            assert found[:-1] == [None] * 5 and found[-1].tolist() == [1.0, 2.0] and found[-1].dtype == np.float64
    assert vector_duplicates.usable_vector([1.0, float("inf")]) is None


def test_candidates_are_read_once_for_many_queries():
    """Queries share the reading of candidates.  All rows of so small a table are candidates; ids repeat and some scores tie."""
    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, at):
            Counted.rows += len(at)
            return np.asarray(self)[at]

    rng = np.random.default_rng(3)
    data = rng.standard_normal((160, 8))
    data[70:90] = data[:20]
    ids = np.arange(160) % 150
    forest = vector_search.HashForest(ids, data)
    forest.vectors = data.view(Counted)
    found = forest.search(data[:100], ids[:100], 20)
    assert Counted.rows < 50 * len(found)
    for n, (near, scores) in enumerate(found):
        others = np.flatnonzero(ids != ids[n])
        exact = (data[others] * data[n]).sum(axis=1)
        best = np.lexsort([ids[others], -exact])[:20]
        assert near.tolist() == ids[others[best]].tolist() and scores.tolist() == exact[best].tolist()


def test_archives_round_trip(spark, tmp_path):
    """Made-up pages in an archive of each version, as crawlers wrote them; equal payloads, an empty one, line breaks inside, and a name look-up."""
    pages = [b"<p>a\r\n\r\nb</p>", b"same", b"", b"same", "é\n".encode()]
    versions = {1: b"%s 10.0.0.1 2024010203040%d text/html %d\n", 2: b"%s 10.0.0.1 2024010203041%d text/html 200 - - 0 x.arc %d\n"}
    (tmp_path / "arc").mkdir()
    for version, form in versions.items():
        about = b"%d 0 test\nfields\n" % version
        data = b"filedesc://x.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
        for n, page in enumerate(pages):
            block = (b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" if n else b"HTTP/1.0 200 OK\nServer: x\n\n") + page
            data += b"\n" + form % (b"http://a b/%d/%d" % (version, n), n, len(block)) + block
        data += b"\n" + (form % (b"dns:a", 9, 4)).replace(b"text/html", b"text/dns") + b"same\n"
        (tmp_path / "arc" / f"{version}.arc").write_bytes(gzip.compress(data[:90]) + gzip.compress(data[90:]) if version == 2 else data)
    archives.convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    rows = archives.read_warc(spark, f"{tmp_path}/warc").collect()
    found = {r["url"].removeprefix("http://a b/"): r for r in rows if r["record_type"] != "resource"}
    assert len({r["id"] for r in rows}) == 12 and [r["payload"] for r in rows if r["record_type"] == "resource"] == [b"same"] * 2
    last = {"1/0": "2/0", "1/1": "2/3", "1/2": "2/2", "1/3": "2/3", "1/4": "2/4", "2/1": "2/3"}
    assert {url: found[url]["refers_to"] for url in found if found[url]["refers_to"]} == {url: found[to]["id"] for url, to in last.items()}
    assert found["2/3"]["payload"] == b"same" and found["2/3"]["date"] == "2024-01-02T03:04:13Z"
    assert all(found[f"{v}/{n}"]["payload_digest"] == archives.payload_digest(p) and found[f"{v}/{n}"]["payload_bytes"] == len(p)
               for v in versions for n, p in enumerate(pages))

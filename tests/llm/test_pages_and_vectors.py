"""WARC round trips and the vector range join against brute force."""

import numpy as np

from aeflow.llm import vector_links, warc


def test_pages_come_back_from_archives(spark, tmp_path):
    html = ["é" * 90_000, "é" * 90_000, None, "WARC/1.1\r\n\r\nx\r\n\r\n", ""]
    rows = [(i + 1, None if i == 1 else f"http://a/{i}\r\n", h) for i, h in enumerate(html)] + [(None, "u", "no id")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("revisit", 3), None: ("response", None)
    }
    for i, _, h in rows:
        data = (h or "").encode()
        assert got[i]["payload_bytes"] == len(data) and got[i]["payload_digest"] == warc.payload_digest(data)
        assert got[i]["payload"] is None or bytes(got[i]["payload"]) == data


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 8)) * 0.25
    x[7] = x[9]
    label = rng.integers(0, 2, 150)
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None], 1), (903, [float("nan")] * 8, 1), (904, x[3].tolist(), None), (905, [], 0)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + odd
    got = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    root = vector_links.local_components(close)
    assert close.any()
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(150)] == list(zip(close.sum(1), root))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)

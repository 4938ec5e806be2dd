"""Rebuild order: layers over chains, joins, long chains and cycles."""

from __future__ import annotations

import random

from orbitledger.operators.lineage import rebuild_order


def _layers(spark, edges, datasets=()):
    known = spark.createDataFrame([(d, 7) for d in datasets], "id string, dataset_type_ref int")
    lineage = spark.createDataFrame([(a, b, "made up") for a, b in edges], "dataset_ref string, source_dataset_ref string, classifier string")
    return {r.dataset_ref: (r.layer, r.dataset_type_ref) for r in rebuild_order(known, lineage).collect()}


def test_layers_cycles_and_datasets_outside_the_lineage(spark):
    edges = [("b", "a"), ("b", "a"), ("c", "b"), ("c", "a"), ("d", "c"), (None, "a"), ("b", None)]
    edges += [("x", "y"), ("y", "x"), ("behind", "x"), ("behind", "d"), ("further", "behind"), ("self", "self")]
    got = _layers(spark, edges, ["a", "d", "alone"])
    assert got == {
        "a": (0, 7), "b": (1, None), "c": (2, None), "d": (3, 7), "alone": (0, 7),
        "x": (None, None), "y": (None, None), "behind": (None, None), "further": (None, None), "self": (None, None),
    }


def test_long_chains_and_random_lineage(spark):
    draw = random.Random(4)
    edges = [(f"chain{n + 1}", f"chain{n}") for n in range(500)]
    edges += [("end", "chain500"), ("end", "chain3"), ("after", "end")]
    edges += [(f"r{n}", f"r{draw.randrange(n)}") for n in range(1, 60) for _ in range(draw.choice((0, 1, 1, 2)))]
    edges += [("loop0", "loop5")] + [(f"loop{n + 1}", f"loop{n}") for n in range(8)]
    sources, layers = {}, {}
    for made, source in edges:
        sources.setdefault(made, set()).add(source)
        sources.setdefault(source, set())
    while True:
        ready = [n for n, s in sources.items() if n not in layers and s <= layers.keys()]
        if not ready:
            break
        layers |= {n: 1 + max((layers[s] for s in sources[n]), default=-1) for n in ready}
    assert _layers(spark, edges) == {n: (layers.get(n), None) for n in sources}
    assert layers["after"] == 502 and "loop8" not in layers


def test_no_lineage_and_no_datasets(spark):
    assert _layers(spark, [], ["a"]) == {"a": (0, 7)}
    assert _layers(spark, []) == {}

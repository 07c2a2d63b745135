"""Graph jobs against brute-force walks on small made-up graphs."""

from gridledger.plans.graphs import change_chains, connected_components


def test_connected_components(spark):
    pairs = [("a", "b"), ("b", "c"), ("x", "y"), ("m", "m2"), ("m2", "a")]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in {"a", "b", "c", "x", "y", "m", "m2", "solo"}], "node string")
    got = {r.node: r.site for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "m": "a", "m2": "a", "x": "x", "y": "x", "solo": "solo"}


def brute_chains(edges):
    """Walk each start: stop at a node without successor, or, on entering a cycle, at
    the cycle's smallest node (the start itself walks the whole cycle)."""
    succ = {}
    for o, n in edges:
        succ[o] = min(n, succ.get(o, n))
    out = {}
    for start in succ:
        path, cur = [start], start
        while True:
            if cur not in succ:
                out[start] = (cur, len(path) - 1)
                break
            cur = succ[cur]
            if cur in path:
                m = min(path[path.index(cur):])
                out[start] = (m, len(path) if m == start else path.index(m))
                break
            path.append(cur)
    return out


def test_change_chains_with_tails_and_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "z"), ("p", "q"), ("q", "r"), ("r", "p"), ("s", "q")]
    df = spark.createDataFrame(edges, "old string, new string")
    got = {r.operator: (r.final, r.hops) for r in change_chains(df).collect()}
    exp = brute_chains(edges)
    assert got == exp

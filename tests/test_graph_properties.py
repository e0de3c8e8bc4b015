"""Degree-ordered common friends and triangles against brute force, on skewed graphs."""

import itertools
import random

import pytest

from plexus.operators import graph as G


def _random_graph(seed, users=120, hubs=3, p=0.05, one_sided=0.2):
    # Made-up graph for the test: a few hubs listed by most users, random edges,
    # some listed on one side only, a few junk tokens and repeated lines.
    rng = random.Random(seed)
    lists = {u: set() for u in range(users)}
    for u in range(hubs, users):
        for h in range(hubs):
            if rng.random() < 0.8:
                lists[u].add(h)
                if rng.random() > one_sided:
                    lists[h].add(u)
    for a, b in itertools.combinations(range(users), 2):
        if rng.random() < p:
            lists[a].add(b)
            if rng.random() > one_sided:
                lists[b].add(a)
    lines = []
    for u, friends in lists.items():
        tokens = [str(f) for f in sorted(friends)]
        if tokens and rng.random() < 0.1:
            half = len(tokens) // 2
            lines.append((u, ",".join(tokens[:half] + ["x1"])))
            lines.append((u, ",".join(tokens[half:] + [str(u)])))
        else:
            lines.append((u, ",".join(tokens)))
    return lists, lines


def _brute(lists):
    pairs = {(min(a, b), max(a, b)) for a, fs in lists.items() for b in fs if a != b}
    mutual = {(a, b): sorted(lists.get(a, set()) & lists.get(b, set())) for a, b in pairs}
    sym = {u: set() for u in lists}
    for a, b in pairs:
        sym.setdefault(a, set()).add(b)
        sym.setdefault(b, set()).add(a)
    triangles = sum(1 for a, b in pairs for c in sym[a] & sym[b] if c > b)
    return pairs, mutual, triangles


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    lists, lines = _random_graph(seed)
    df = spark.createDataFrame(lines, "user_id long, friends string")
    clean = G.clean_friend_lists(df)
    pairs = G.friend_pairs(clean)
    want_pairs, want_mutual, want_triangles = _brute(lists)
    assert {(r.user_a, r.user_b) for r in pairs.collect()} == want_pairs
    got = {(r.user_a, r.user_b): r.mutual for r in G.mutual_friend_lists(pairs, clean).collect()}
    assert got == want_mutual
    counts = {(r.user_a, r.user_b): r.n_mutual
              for r in G.mutual_friend_counts(pairs, clean).collect()}
    assert counts == {k: len(v) for k, v in want_mutual.items()}
    assert G.triangle_count(pairs).first().n_triangles == want_triangles


def test_symmetric_law(spark):
    lists, _ = _random_graph(3, one_sided=0.0)
    lines = [(u, ",".join(str(f) for f in fs)) for u, fs in lists.items()]
    clean = G.clean_friend_lists(spark.createDataFrame(lines, "user_id long, friends string"))
    pairs = G.friend_pairs(clean)
    total = sum(r.n_mutual for r in G.mutual_friend_counts(pairs, clean).collect())
    assert total == 3 * G.triangle_count(pairs).first().n_triangles


def test_recommendations_through_hubs(spark):
    """Many hubs of all sizes against counting every pair of lists."""
    import random

    from plexus.operators.graph import friend_pairs
    from plexus.operators.recommend import recommend_friends

    draw = random.Random(3)
    lists = {u: sorted({f for f in range(12) if draw.random() < 0.4 / (1 + f % 5)} | set(draw.sample(range(150), draw.choice([0, 0, 2, 4])))
                       - {u}) for u in range(150)}
    lists = {u: [f for f in friends if f != u] for u, friends in lists.items()}
    expected = []
    for u, own in lists.items():
        scores = sorted((-len(set(own) & set(other)), v) for v, other in lists.items()
                        if v != u and v not in own and u not in other and set(own) & set(other))
        expected += [(u, rank, v, -n) for rank, (n, v) in enumerate(scores[:3], 1)]
    table = spark.createDataFrame(list(lists.items()), "user_id long, friends array<long>").cache()
    for listers in (10, 1_000):
        assert sorted(map(tuple, recommend_friends(table, friend_pairs(table), 3, listers).collect())) == expected


def test_recommendations_move_counted_pairs_once(spark):
    """Counts, hubs and friends of a pair meet in one shuffle; users with null, empty or one-sided lists stay as they are."""
    from plexus.operators.graph import friend_pairs
    from plexus.operators.recommend import recommend_friends

    table = spark.createDataFrame([(1, [2, 3]), (2, [3]), (4, [2, 3]), (5, []), (6, None), (7, [3])],
                                  "user_id long, friends array<long>")
    expected = [(1, 1, 4, 2), (1, 2, 7, 1), (2, 1, 7, 1), (4, 1, 1, 2), (4, 2, 7, 1), (7, 1, 1, 1), (7, 2, 2, 1), (7, 3, 4, 1)]
    for listers in (3, 1_000):
        assert sorted(map(tuple, recommend_friends(table, friend_pairs(table), 3, listers).collect())) == expected
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = recommend_friends(table, friend_pairs(table), 3, 1_000)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Two sides of shared friends, counted pairs, friend pairs, and the best of each user.
    assert plan.count("Exchange hashpartitioning") == 5

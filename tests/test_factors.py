"""Recommendations on made-up choices of people with different tastes."""

import random
from collections import Counter

from ordino.operators.factors import recommend

CHOICES = "person string, thing string, later boolean"


def make_choices(rnd):
    """Two groups of people, each with its own 20 things; every thing of a group is equally liked there."""
    rows = []
    for i in range(80):
        group = "ab"[i % 4 == 0]
        liked = rnd.sample(range(20), 12)
        rows += [(f"p{i}", f"{group}{k}", n >= 8) for n, k in enumerate(liked)]
    return rows


def test_recommendations_beat_the_most_popular_things(spark):
    rows = make_choices(random.Random(5))
    earlier = [r for r in rows if not r[2]]
    later = {r[:2] for r in rows if r[2]}
    # The last of the earlier choices serve to choose the number of factors.
    marked = [(p, t, i % 4 == 3) for i, (p, t, _) in enumerate(earlier)]
    found = recommend(spark.createDataFrame(marked + marked[:9], CHOICES), "person", "thing", "later", top=6).collect()
    seen = {r[:2] for r in earlier}
    assert not seen & {(r.person, r.thing) for r in found}
    by_person = Counter(r.person for r in found)
    assert set(by_person.values()) == {6} and len(by_person) == 80
    assert all(sorted(r["rank"] for r in found if r.person == p) == [1, 2, 3, 4, 5, 6] for p in ("p0", "p7"))
    popular = [t for t, _ in Counter(t for _, t, _ in earlier).most_common()]
    popular_hits = sum((p, t) in later for p in by_person for t in [t for t in popular if (p, t) not in seen][:6])
    assert sum((r.person, r.thing) in later for r in found) > 1.15 * popular_hits


def test_people_who_have_seen_nearly_everything(spark):
    rows = [("all", f"t{i}", False) for i in range(9)] + [("most", f"t{i}", False) for i in range(7)] + [("one", "t0", True)]
    found = recommend(spark.createDataFrame(rows, CHOICES), "person", "thing", "later", top=3, candidates=(1,)).collect()
    assert {(r.person, r.thing) for r in found if r.person != "one"} == {("most", "t7"), ("most", "t8")}
    assert sum(r.person == "one" for r in found) == 3


def test_no_choices(spark):
    assert recommend(spark.createDataFrame([], CHOICES), "person", "thing", "later").count() == 0

"""Similar communities against the cosine of every pair."""

import math
import random

import pytest

from trendweave.operators.similarity import similar_communities


def _brute(profiles, nearest):
    def cosine(x, y):
        return sum(n * y.get(k, 0) for k, n in x.items()) / math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))

    found = {}
    for name, own in profiles.items():
        ranked = sorted((-round(cosine(own, other), 12), o) for o, other in profiles.items() if o != name and set(own) & set(other))
        found |= {(name, rank): -s for rank, (s, _) in enumerate(ranked[:nearest], 1)}
    return found


@pytest.mark.parametrize("rare", [0, 3, 1000])
def test_nearest_communities_equal_those_of_all_pairs(spark, rare):
    """Made-up communities; everyone uses the keyword 'all', and one community uses nothing else."""
    draw = random.Random(rare)
    profiles = {f"c{i}": {"all": draw.randrange(1, 9)} | {f"k{draw.randrange(20)}": draw.randrange(1, 9) for _ in range(4)} for i in range(25)}
    profiles |= {"only": {"all": 3}, "alone": {"nowhere": 2}}
    rows = [(c, k) for c, p in profiles.items() for k, n in p.items() for _ in range(n)] + [(None, "all")]
    got = similar_communities(spark.createDataFrame(rows, "subreddit string, keyword string"), nearest=4, rare=rare).collect()
    assert {(r.subreddit, r.rank): pytest.approx(r.similarity) for r in got} == _brute(profiles, 4)
    assert all(r.subreddit != r.other for r in got)

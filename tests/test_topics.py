"""Topics of incident descriptions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from framelearn.plans import incidents


def test_topics_tell_more_than_word_frequencies(spark, sf01):
    result = incidents.run_topics(spark, sf01)
    rows = result.table.collect()
    probability = defaultdict(dict)
    for r in result.reports["term_probabilities"].collect():
        probability[r.term][r.topic] = r.probability
    for topic in range(10):
        assert sum(p[topic] for p in probability.values()) == pytest.approx(1)
    assert result.reports["top_terms"].count() == 100
    counts = [(r.descript, dict(zip(r["indices"], r["values"]))) for r in incidents.incident_term_counts(spark, sf01).collect()]
    terms = incidents.collect_terms(incidents.incident_vocabulary(spark, sf01))
    by_text = dict(counts)
    assert Counter(r.descript for r in rows) == Counter(text for text, _ in counts)
    total = sum((Counter(c) for _, c in counts), Counter())
    n = sum(total.values())
    gain, mixes = 0.0, {}
    for r in rows:
        own = by_text[r.descript]
        assert (r.topic_mix is None) == (not own)
        if own:
            assert len(r.topic_mix) == 10 and min(r.topic_mix) >= 0 and sum(r.topic_mix) == pytest.approx(1, abs=1e-6)
            assert mixes.setdefault(tuple(sorted(own.items())), r.topic_mix) == pytest.approx(r.topic_mix)
        for i, count in own.items():
            mixed = sum(share * probability[terms[i]][topic] for topic, share in enumerate(r.topic_mix))
            gain += count * (math.log(mixed) - math.log(total[i] / n))
    assert gain / n > 0.1

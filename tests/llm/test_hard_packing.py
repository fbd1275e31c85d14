"""Packing of pieces that greedy best fit can't pack well."""

from __future__ import annotations

import random

from framelearn.llm import packing

CAPACITY = 2048


def test_genetic_packing_closes_most_of_the_gap():
    """Triples made up for the test fill 300 sequences exactly."""
    rng = random.Random(4)
    lengths = []
    for _ in range(300):
        one = rng.randint(780, 1000)
        two = rng.randint(512, CAPACITY - one - 400)
        lengths += [one, two, CAPACITY - one - two]
    rng.shuffle(lengths)
    greedy = packing.best_fit(lengths, CAPACITY, [], list(range(len(lengths))))
    guests = []
    for era in range(packing.ERAS):
        guests = [packing.evolve(lengths, CAPACITY, list(guests), island + packing.ISLANDS * era) for island in range(packing.ISLANDS)]
    best = min(guests, key=len)
    assert sorted(i for pieces in best for i in pieces) == list(range(900))
    assert all(sum(lengths[i] for i in pieces) <= CAPACITY for pieces in best)
    assert len(greedy) > 310 and len(best) - 300 <= (len(greedy) - 300) / 2


def test_odd_sets_of_pieces():
    for lengths in ([1], [2047, 1], [2047, 2047], [1] * 3000, [1025] * 5):
        best = packing.evolve(lengths, CAPACITY, [], 0)
        assert sorted(i for pieces in best for i in pieces) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in pieces) <= CAPACITY for pieces in best)

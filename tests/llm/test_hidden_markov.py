"""Expected counts and likelihoods against a sum over all paths of states."""

from __future__ import annotations

from itertools import product

import numpy as np

from barsmith.llm.language_model import STATES, Expected, Hmm, side_by_side


def test_counts_equal_those_of_all_paths():
    pick = np.random.default_rng(1)
    counts = np.array([4.0, 3, 9, 1, 6])
    model = Hmm.from_counts(pick.random(STATES), pick.random((STATES, STATES)) * 9, pick.random((5, STATES)) * 99, counts)
    texts = [np.array(ids, "<i4") for ids in ([2, 4, 0], [0], [3, 2, 2, 0], [1, 0], [4, 4, 0])]
    want, logs = Expected(5), []
    for ids in texts:
        paths = np.array(list(product(range(STATES), repeat=len(ids))))
        chance = model.start[paths[:, 0]] * model.emits[ids, paths].prod(1)
        chance = chance * model.moves[paths[:, :-1], paths[:, 1:]].prod(1)
        logs.append(np.log10(chance.sum()))
        share = chance / chance.sum()
        np.add.at(want.start, paths[:, 0], share)
        for t, symbol in enumerate(ids):
            np.add.at(want.emits[symbol], paths[:, t], share)
            if t:
                np.add.at(want.moves, (paths[:, t - 1], paths[:, t]), share)
    found = Expected(5)
    model.expect(texts, found)
    assert np.allclose(model.log10(texts), logs)
    assert np.isclose(found.log, sum(logs) * np.log(10), rtol=1e-5)
    for name in ("start", "moves", "emits"):
        assert np.allclose(getattr(found, name), getattr(want, name), rtol=1e-4, atol=1e-5)


def test_long_texts_equal_a_recursion_of_single_steps():
    pick = np.random.default_rng(2)
    counts = np.array([9.0, 1, 700, 40, 2])
    model = Hmm.from_counts(pick.random(STATES), pick.random((STATES, STATES)) * 9, pick.random((5, STATES)) * 99, counts)
    texts = [pick.integers(0, 5, size).astype("<i4") for size in (70, 16, 17, 1, 33, 70, 400)]
    logs, emits, moves = [], np.zeros((5, STATES)), np.zeros((STATES, STATES))
    for ids in texts:
        shown, before, log = model.emits[ids], [model.start], 0.0
        for own in shown:
            now = before[-1] * own
            log += np.log10(now.sum())
            before.append(now / now.sum() @ model.moves)
        logs.append(log)
        after = np.ones(STATES)
        for t in range(len(ids) - 1, -1, -1):
            share = before[t] * shown[t] * after
            emits[ids[t]] += share / share.sum()
            after = shown[t] * after
            if t:
                last = before[t - 1] * shown[t - 1]
                pairs = last[:, None] * model.moves * after
                moves += pairs / pairs.sum()
            after = model.moves @ after / after.sum()
    found = Expected(5)
    model.expect(texts, found)
    assert np.allclose(model.log10(texts), logs)
    assert np.isclose(found.log, sum(logs) * np.log(10))
    assert np.allclose(found.emits, emits)
    assert np.allclose(found.moves, moves)


def test_short_texts_go_along_with_a_long_one():
    texts = [np.zeros(size, "<i4") for size in [5_000] + [100] * 2_000]
    assert sum(len(times) for _, _, times, *_ in side_by_side(texts)) == 5_000

"""Test renewal chains against a brute-force search over all policy pairs."""

import random
from datetime import timedelta

from claimladder.operators import renewals
from claimladder.plans.portfolio import renewal_chains
from tests.books import day, write_book


def policy(number, holder_id, start_offset: int, end_offset: int) -> tuple:
    epoch = day("2015-01-01")
    return (
        f"C{number}",
        epoch + timedelta(start_offset),
        holder_id,
        1.0,
        "North",
        epoch + timedelta(end_offset),
    )


def find_reference_chains(policies: list[tuple]) -> dict[str, str]:
    valid_policies = [row for row in policies if row[2] is not None and row[5] > row[1]]
    chain_by_policy = {row[0]: {row[0]} for row in policies}
    for expiring in valid_policies:
        for renewing in valid_policies:
            if (expiring[2], expiring[5]) == (renewing[2], renewing[1]):
                chain = chain_by_policy[expiring[0]] | chain_by_policy[renewing[0]]
                chain_by_policy.update(dict.fromkeys(chain, chain))
    return {number: min(chain) for number, chain in chain_by_policy.items()}


def test_renewal_chains_handle_long_chains_branches_and_unlinked_policies(
    large_spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    long_chain = [(1, start, start + 1) for start in range(500)]
    branching_terms = [
        (2, start, start + rng.randint(-1, 40))
        for start in rng.choices(range(300), k=350)
    ]
    unlinked_terms = [
        (3, 0, 365),
        (3, 0, 365),
        (3, 0, 730),
        (4, 365, 730),
        (None, 0, 5),
        (None, 5, 9),
    ]
    terms = long_chain + branching_terms + unlinked_terms
    policies = [
        policy(number, *term)
        for number, term in enumerate(rng.sample(terms, len(terms)))
    ]
    calls, large_star = [], renewals._large_star
    monkeypatch.setattr(
        renewals, "_large_star", lambda edges: calls.append(1) or large_star(edges)
    )

    chains = renewal_chains(
        large_spark, write_book(tmp_path, {"raw_policy": policies})
    ).collect()
    assert {row.policy_number: row.chain_id for row in chains} == find_reference_chains(
        policies
    )
    assert len(chains) == len(policies) and max(row.n_policies for row in chains) == 500
    assert len(calls) <= 12

"""Test thread and payment graph jobs against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import pytest

from tests import ahead
from tests.builders import address, frame, sale, write_tables
from tests.checks import assert_same_rows, table
from tollbook.plans import network
from tollbook.schemas import LEDGER

parametrize_job = partial(ahead.runs, on=["deep_data", "sample_data"])


def make_ledger_rows(payments: list[tuple[int, int, int]]) -> list[dict]:
    return [
        sale(
            f"0x{index}",
            collector=address(payer),
            origin_addr=address(payee),
            block_time=time,
        )
        for index, (payer, payee, time) in enumerate(payments)
    ]


@pytest.fixture(scope="module")
def deep_data(odd_data, tmp_path_factory) -> str:
    """Extend `odd_data` with long paths and cycles, linked 3-cycles and a sparse random graph."""
    rng = random.Random(8)
    chain = rng.sample(range(1000, 1200), 200)
    ring = rng.sample(range(2000, 2100), 100)
    payments = [
        (a, b, step // 2) for step, (a, b) in enumerate(pairwise([chain[0], *chain]))
    ]
    payments += [
        (a, b, rng.randrange(9)) for a, b in pairwise([chain[3], *ring, ring[0]])
    ]
    for offset in range(3000, 3030, 3):
        payments += [
            (offset + a, offset + b, 0) for a, b in [(0, 1), (1, 2), (2, 0), (2, 3)]
        ]
    payments += [
        (*rng.choices(range(4000, 4060), k=2), rng.randrange(9)) for _ in range(100)
    ]
    referrals = [
        sale(
            f"0xr{n}",
            collector=address(n),
            mirr_addr=address(n - 1),
            block_time=n - (n == 5050),
        )
        | {"recipient_type": 1}
        for n in range(5000, 5070)
    ]
    edges = [
        *pairwise(chain),
        *pairwise([*range(2200, 2220), *ring, ring[0]]),
        (1, 2),
        (2, 1),
    ]
    replies = [
        {
            "profile_id": 99,
            "pub_id": pub,
            "profile_id_pointed": 99,
            "pub_id_pointed": parent,
        }
        for pub, parent in edges
    ]
    sales = [
        sale(f"0xt{pub}", root_pro_id=99, root_pub_id=pub) for pub, _ in edges[::7]
    ]
    return write_tables(
        tmp_path_factory.mktemp("deep"),
        stored_ledger=table(odd_data, "stored_ledger")
        + make_ledger_rows(payments)
        + referrals
        + sales,
        publications=table(odd_data, "publications") + replies,
    )


@pytest.fixture
def payments(data_dir) -> list[tuple[str, str, int]]:
    return [
        (row["collector"].lower(), row["origin_addr"].lower(), row["block_time"])
        for row in table(data_dir, "stored_ledger")
        if row["collector"] is not None
    ]


@pytest.fixture
def walks(data_dir) -> dict[tuple, tuple[list[tuple], tuple]]:
    """Map each publication to its ancestor path and the parent key where traversal stops."""
    parents = {
        (row["profile_id"], row["pub_id"]): (
            row["profile_id_pointed"],
            row["pub_id_pointed"],
        )
        for row in table(data_dir, "publications")
    }
    paths = {}
    for start in parents:
        visited, node = [], start
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        paths[start] = visited, node
    return paths


def find_reachable_nodes(edges: list[tuple[str, str]]) -> dict[str, set[str]]:
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start], frontier = {start}, {start}
        while frontier:
            frontier = (
                set().union(*(successors[node] for node in frontier)) - reachable[start]
            )
            reachable[start] |= frontier
    return reachable


@parametrize_job("thread_roots")
def test_thread_roots(result, walks):
    expected = [
        (
            (*start, None, None, None, "cycle")
            if stop in visited
            else (
                *start,
                *visited[-1],
                len(visited) - 1,
                "complete" if None in stop else "broken",
            )
        )
        for start, (visited, stop) in walks.items()
    ]
    assert_same_rows(result, expected)


@parametrize_job("thread_sales_rollup")
def test_thread_sales_rollup(result, data_dir, walks):
    counts = Counter(
        (r["root_pro_id"], r["root_pub_id"]) for r in table(data_dir, "stored_ledger")
    )
    subtree_sales = defaultdict(list)
    for descendant, (visited, _) in walks.items():
        for ancestor in visited:
            subtree_sales[ancestor].append(counts[descendant])
    expected = [
        (*node, len(sales) - 1, counts[node], sum(sales))
        for node, sales in subtree_sales.items()
    ]
    assert_same_rows(result, expected)


@parametrize_job("referral_cascades")
def test_referral_cascades(result, data_dir):
    sales = [
        row for row in table(data_dir, "stored_ledger") if row["collector"] is not None
    ]
    times, traces = {}, {}
    for row in sorted(
        sales, key=lambda r: (r["block_time"], r["hash"], r["log_idx"], r["pro_id"])
    ):
        root = row["root_pro_id"], row["root_pub_id"]
        buyer, referrer = (
            (*root, str(row[role]).lower()) for role in ("collector", "mirr_addr")
        )
        if buyer not in times:
            times[buyer], traces[buyer] = row["block_time"], (None, buyer[2], 0)
            if (
                row["recipient_type"] == 1
                and times.get(referrer, times[buyer]) < times[buyer]
            ):
                traces[buyer] = (
                    referrer[2],
                    traces[referrer][1],
                    traces[referrer][2] + 1,
                )
    sizes = Counter((*buyer[:2], seed) for buyer, (_, seed, _) in traces.items())
    expected = [
        (*buyer, *trace, sizes[*buyer[:2], trace[1]]) for buyer, trace in traces.items()
    ]
    assert_same_rows(result, expected)


@parametrize_job("wallet_clusters")
def test_wallet_clusters(result, payments):
    purchases = Counter(payer for payer, *_ in payments)
    components = find_reachable_nodes(
        [edge for a, b, _ in payments for edge in [(a, b), (b, a)]]
    )
    expected = [
        (
            wallet,
            min(component),
            len(component),
            sum(purchases[member] for member in component),
        )
        for wallet, component in components.items()
    ]
    assert_same_rows(result, expected)


@parametrize_job("payment_rings")
def test_payment_rings(result, payments):
    reachable_from = find_reachable_nodes([payment[:2] for payment in payments])
    expected = []
    for wallet, reachable in reachable_from.items():
        ring = {other for other in reachable if wallet in reachable_from[other]}
        counts = Counter(
            payee in ring for payer, payee, _ in payments if payer == wallet
        )
        if len(ring) > 1:
            expected.append((wallet, min(ring), len(ring), counts[True], counts[False]))
    assert_same_rows(result, expected)


@parametrize_job("wallet_influence")
def test_wallet_influence_matches_pagerank(result, payments):
    wallets = {wallet for payment in payments for wallet in payment[:2]}
    edges = [(payer, payee) for payer, payee, _ in payments if payer != payee]
    out_degree = Counter(payer for payer, _ in edges)
    payer_counts = Counter(payee for _, payee in set(edges))
    scores = dict.fromkeys(wallets, 1 / len(wallets))
    for _ in range(20):
        dangling_share = sum(
            scores[wallet] for wallet in wallets - set(out_degree)
        ) / len(wallets)
        contribs = dict.fromkeys(wallets, dangling_share)
        for payer, payee in edges:
            contribs[payee] += scores[payer] / out_degree[payer]
        scores = {
            wallet: 0.15 / len(wallets) + 0.85 * contribs[wallet] for wallet in wallets
        }
    expected = [
        (wallet, score, payer_counts[wallet]) for wallet, score in scores.items()
    ]
    assert_same_rows(result, expected)


@parametrize_job("self_dealer_fund_trace")
def test_fund_trace(result, payments):
    sources = {payer for payer, payee, _ in payments if payer == payee}
    exposed = {}
    previous = None
    while exposed != previous:
        previous = dict(exposed)
        for payer, payee, time in payments:
            if payer == payee or exposed.get(payer, time + 1) <= time:
                exposed[payee] = min(time, exposed.get(payee, time))
    expected = [(wallet, since, wallet in sources) for wallet, since in exposed.items()]
    assert_same_rows(result, expected)


def test_community_detection_recovers_planted_groups_despite_shared_hub(spark):
    rng = random.Random(2)
    payments = [(9_999, 9_999, 0)]
    for group in range(100, 700, 100):
        for buyer in range(group + 4, group + 30):
            payments += [(buyer, group + rng.randrange(4), 0) for _ in range(8)] + [
                (buyer, 0, 0)
            ]
    actual = network.find_communities(
        frame(spark, make_ledger_rows(payments), LEDGER)
    ).collect()
    community = {row.wallet: row.community for row in actual}
    for group in range(100, 700, 100):
        assert (
            len({community[address(wallet)] for wallet in range(group, group + 30)})
            == 1
        )
    assert (
        len({community[address(wallet)] for wallet in [*range(100, 700, 100), 9_999]})
        == 7
    )
    assert sum(row.inside_payments + row.outside_payments for row in actual) == 2 * len(
        payments
    )
    assert all(
        row.community_size == [*community.values()].count(row.community)
        for row in actual
    )


def test_community_detection_converges_on_long_cycle(spark):
    ring = [(wallet, (wallet + 1) % 3_000, 0) for wallet in range(3_000)]
    actual = network.find_communities(
        frame(spark, make_ledger_rows(ring), LEDGER)
    ).collect()
    random_baseline = sum(row.community_size for row in actual) / 3_000**2
    assert sum(row.inside_payments for row in actual) / 6_000 - random_baseline > 0.955


@parametrize_job("wallet_communities", on=["sample_data"])
def test_sample_communities_have_high_modularity(result):
    volumes = Counter()
    for row in result:
        volumes[row.community] += row.inside_payments + row.outside_payments
    random_baseline = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert (
        sum(row.inside_payments for row in result) / volumes.total() - random_baseline
        > 0.4
    )

import random
from types import SimpleNamespace

from bazaar.operators import recommend as R

EVENTS = "line_id long, user_id string, product_id string, action_type string"


def _events(spark, seed=5):
    """Made-up events of two groups of users, who like different products, and some rows that mean nothing."""
    rng = random.Random(seed)
    rows = []
    for user in range(60):
        liked = [f"{'ab'[user % 2]}{p:02d}" for p in range(24)]
        rows += [(f"u{user:02d}", p, rng.choice(["AIME", "VOUT", "ACHAT"])) for p in rng.sample(liked, 12)]
    rows += [("single", "a00", "AIME"), (None, "a01", "AIME"), ("u00", None, "AIME"), ("u01", "b99", "aime")]
    rng.shuffle(rows)
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows + rows[:40])], EVENTS), rows


def _plain_split(rows):
    order = {}
    for user, product, action in rows:
        if user and product and action in ("AIME", "VOUT", "ACHAT"):
            order.setdefault(user, [])
            if product not in order[user]:
                order[user].append(product)
    return {u: set(p[:-1] or p) for u, p in order.items()}, {u: p[-1] for u, p in order.items() if len(p) > 1}


def test_recommendations_and_their_hit_rates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_SIZE", 17)  # several blocks
    events, rows = _events(spark)
    known, held_out = _plain_split(rows)
    split = R.hold_out_newest(R.interests(events)).checkpoint()
    assert {r.user_id: r.product_id for r in split.where("held_out").collect()} == held_out
    of_known = split.where("not held_out")
    R.Recommender.train(of_known).save(f"{tmp_path}/model")
    model = R.Recommender.load(spark, f"{tmp_path}/model")
    recommended = model.recommend(of_known).checkpoint()

    users = {r.id: r.features for r in model.factors.userFactors.collect()}
    products = {r.id: r.features for r in model.factors.itemFactors.collect()}
    user_numbers = {r.user_id: r.number for r in model.users.collect()}
    product_numbers = {r.product_id: r.number for r in model.products.collect()}
    assert [user_numbers[u] for u in sorted(known)] == list(range(len(known)))
    got = {}
    for r in recommended.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.product_id, r.score))
        assert r.rank == len(got[r.user_id])
    for user, own in known.items():
        score = lambda p: sum(a * b for a, b in zip(users[user_numbers[user]], products[product_numbers[p]]))
        best = sorted((score(p) for p in product_numbers if p not in own), reverse=True)[:10]
        assert not own & {p for p, _ in got[user]} and len({p for p, _ in got[user]}) == 10
        assert all(abs(s - b) < 1e-4 and abs(s - score(p)) < 1e-4 for (p, s), b in zip(got[user], best))

    counts = {p: sum(p in own for own in known.values()) for p in product_numbers}
    popular = sorted(counts, key=lambda p: (-counts[p], p))
    hits = sum(held_out[u] in [p for p in popular if p not in known[u]][:10] for u in held_out)
    rates = R.hit_rates(recommended, split).first()
    assert rates.users == len(held_out)
    assert abs(rates.popular_hit_rate - hits / len(held_out)) < 1e-9
    assert abs(rates.hit_rate - sum(held_out[u] in dict(got[u]) for u in held_out) / len(held_out)) < 1e-9
    # users want what their group wants, which popularity alone can't tell
    assert rates.hit_rate > rates.popular_hit_rate


def test_nobody_interested_gives_an_empty_result(spark):
    nothing = R.hold_out_newest(R.interests(spark.createDataFrame([], EVENTS)))
    assert nothing.count() == 0
    assert R.hit_rates(spark.createDataFrame([], "user_id string, product_id string"), nothing).first().users == 0


def test_only_users_within_reach_are_compared_with_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_SIZE", 20)
    rng = random.Random(3)
    vector = lambda length: [length * x for x in rng.choice([(0.6, 0.8), (0.8, 0.6), (0.96, 0.28)])]
    # 20 long vectors that everyone is scored against, and 400 short ones
    products = [vector(1 + rng.random() if p < 20 else 0.1 * rng.random()) for p in range(420)]
    users = [vector(1 + rng.random()) for _ in range(50)]
    factors = lambda rows: spark.createDataFrame(list(enumerate(rows)), "id int, features array<float>")
    numbers = lambda rows, name: spark.createDataFrame([(f"{name}{i:03d}", i) for i in range(len(rows))], f"{name} string, number int")
    model = R.Recommender(
        SimpleNamespace(rank=2, userFactors=factors(users), itemFactors=factors(products)), numbers(users, "user_id"), numbers(products, "product_id")
    )
    # the first user knows so many of the long ones that short ones are needed, too
    own = {(0, p) for p in range(15)} | {(u, u % 20) for u in range(50)}
    known = spark.createDataFrame([(f"user_id{u:03d}", f"product_id{p:03d}") for u, p in own], "user_id string, product_id string")
    reached = []
    within_reach = R.Recommender._within_reach
    monkeypatch.setattr(R.Recommender, "_within_reach", lambda *args: reached.append(within_reach(*args)) or reached[-1])
    got = {}
    for row in model.recommend(known).orderBy("user_id", "rank").collect():
        got.setdefault(int(row.user_id[-3:]), []).append(row.score)
    for u, user in enumerate(users):
        scores = [sum(a * b for a, b in zip(user, product)) for p, product in enumerate(products) if (u, p) not in own]
        assert len(got[u]) == 10
        assert all(abs(a - b) < 1e-5 for a, b in zip(got[u], sorted(scores, reverse=True)))
    placed, reachable = reached[0]
    assert placed.join(reachable, "direction").select("user").distinct().count() == 1

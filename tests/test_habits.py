"""Reports about habits of users and programs, checked against plain versions."""

import random
import re
from collections import defaultdict
from decimal import Decimal

from trafficlake import schemas
from trafficlake.operators import reports
from trafficlake.operators.incremental import day_of

FACTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRAFFIC.fields if f.name != "day")
NAMES = {1: "-", 2: "ann", 3: "bob", 4: "ann", 5: "Ann"}
SITES = ["HTTP://A.test:80/x", "a.test:443", "https://b.test/a:1", "b.test:x", "://c", "c.test:1:2", "É.test", "http://http://d"]


def made_up(spark):
    rng = random.Random(6)
    rows = [(Decimal(rng.choice([0, 86399, 86400, 200000, 500000]) * 1000 + rng.randint(0, 60) * rng.choice([1, 500, 1000])).scaleb(-3),
             rng.choice([None, 1, 2, 3, 4, 99]), rng.choice([None, 1, 2, 3, 4, 5, 99]), 1, rng.choice([0, 1, 40, 60]),
             rng.choice(SITES), "GET", "-", rng.randint(1, 2)) for _ in range(1500)]
    rows += [(Decimal(60 * i), 2, 2, 1, 100, "home.test:443", "CONNECT", "-", 1) for i in range(3000)]
    return rows, day_of(spark.createDataFrame(rows, FACTS).repartition(4)), spark.createDataFrame(list(NAMES.items()), schemas.DICTIONARY)


def test_regular_contacts_equal_brute_force(spark):
    rows, traffic, names = made_up(spark)
    times = defaultdict(set)
    for date, ip, *_, site, _, _, _ in rows:
        if ip in NAMES:
            host = re.sub(r":[0-9]+\Z", "", re.sub("^https?://", "", site, flags=re.I).split("/")[0])
            times[NAMES[ip], re.sub("[A-Z]", lambda m: m[0].lower(), host)].add(date)
    want = set()
    for pair, dates in times.items():
        dates = sorted(dates)
        gaps = sorted(b - a for a, b in zip(dates, dates[1:]))
        if len(gaps) >= 2:
            usual = gaps[(len(gaps) + 1) // 2 - 1]
            want.add((*pair, len(gaps), usual, sum(abs(g - usual) * 10 <= usual for g in gaps)))
    got = reports.regular_contacts(traffic, names)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 20
    assert sorted(map(tuple, reports.regular_contacts(traffic.unionByName(traffic), names).collect())) == sorted(want)


def test_quota_overruns_equal_brute_force(spark):
    rows, traffic, names = made_up(spark)
    days = defaultdict(list)
    for date, _, login, _, size, *_ in rows:
        if NAMES.get(login, "-") != "-":
            days[NAMES[login], int(date // 86400)].append((date, size))
    for quota in (0, 500, 5000, 144000):
        want = set()
        for (login, day), used in days.items():
            over = [d for d, _ in used if sum(s for e, s in used if e <= d) > quota] if sum(s for _, s in used) > quota else []
            if over:
                late = [s for d, s in used if d > min(over)]
                want.add((login, day, min(over), sum(s for _, s in used), len(late), sum(late)))
        got = {(r.login, r.day.toordinal() - 719163, r.blocked_from, r.sizeinbytes, r.late_requests, r.late_bytes)
               for r in reports.quota_overruns(traffic, names, quota).collect()}
        assert got == want

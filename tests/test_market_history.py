"""The market of past days against looking up every advert on every day."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

from vitrina.operators.market_history import market_history

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 25)


def sightings():
    """Made-up sightings: changes of model, gaps around seven days, midnights, one popular segment."""
    rng, rows = random.Random(8), []
    for advert in range(60):
        time = dt.datetime(2023, 12, 30) + dt.timedelta(hours=rng.randint(0, 300))
        for _ in range(rng.randint(1, 8)):
            model = rng.choice(["Rio", "Rio", "Rio", "", "Picanto"])
            price = rng.choice([None, Decimal(rng.randint(1000, 3000)), Decimal("1000.50")])
            rows.append((len(rows), f"u{advert}", time, rng.choice(["Kia"] * 9 + [None]), model, 2019, price))
            time += dt.timedelta(hours=rng.choice([24, 24, 30, 168, 169, 300]))
            time = time.replace(hour=0) if rng.random() < 0.3 else time
    return rows


def by_looking_up_every_day(rows):
    live, out = {}, {}
    for n in range((LAST - FIRST).days + 1):
        day, before, live, latest = FIRST + dt.timedelta(days=n), live, {}, {}
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        for r in rows:
            if r[3] is not None and r[2] < end:
                latest[r[1]] = max(latest.get(r[1], r), r, key=lambda x: (x[2], x[0]))
        prices = defaultdict(list)
        for url, r in latest.items():
            if end - r[2] <= dt.timedelta(days=7):
                live[url] = r[3:6]
                prices[r[3:6]] += [r[6]] if r[6] is not None else []
        for segment in {*live.values(), *before.values()}:
            now, then = ({u for u, s in side.items() if s == segment} for side in (live, before))
            middle = Decimal(median(prices[segment])).quantize(0, ROUND_HALF_UP) if prices[segment] else None
            out[day, *segment] = (len(now), len(now - then), len(then - now), middle)
    return out


def test_history_matches_looking_up_every_day(spark):
    frame = spark.createDataFrame([(*r[:2], r[2].replace(tzinfo=dt.timezone.utc), *r[3:]) for r in sightings()],
                                  "id long, source_url string, scraped_at timestamp, brand string, model string, year int, price_usd decimal(10,2)")
    found = {(r.day, r.brand, r.model, r.year): (r.live_listings, r.arrived, r.gone, r.median_price)
             for r in market_history(frame, FIRST, LAST).collect()}
    assert found == by_looking_up_every_day(sightings())

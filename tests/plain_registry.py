"""Plain-Python versions of whole-registry jobs, over lists of dicts, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from provider_analytics.functions.states import CODES_WITHOUT_NAME, STATE_NAMES
from provider_analytics.schema import ADDRESS_COLUMNS, LIFECYCLE_DATES, TAXONOMY_SLOTS


def day(value):
    if re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", value or ""):
        month, date, year = map(int, value.split("/"))
        try:
            return dt.date(year, month, date)
        except ValueError:
            return None
    return None


def codes(row):
    return [row[c] for c in TAXONOMY_SLOTS if row[c]]


def is_physician(row):
    return any(c.startswith("20") for c in codes(row))


def nulls_last(row, columns):
    return [(row[c] is None, (row[c] or "").encode()) for c in columns]


def address(row):
    return tuple(row[c] for c in ADDRESS_COLUMNS)


def state_code(value):
    bare = "".join(c.upper() if c.isascii() else c for c in value or "" if not c.isascii() or c.isalnum())
    bare = re.sub("^[AFD]PO(A[AEP])$", r"\1", bare)
    named = {name.upper().replace(" ", ""): code for code, name in STATE_NAMES.items()}
    return bare if bare in {*STATE_NAMES, *CODES_WITHOUT_NAME} else named.get(bare)


def current(rows, columns):
    found = defaultdict(list)
    for row in rows:
        found[row["npi"]].append(row)
    newest = {npi: max(day(r["last_update_date"]) or dt.date.min for r in group) for npi, group in found.items()}
    return {
        npi: min((r for r in group if (day(r["last_update_date"]) or dt.date.min) == newest[npi]), key=lambda r: nulls_last(r, columns))
        for npi, group in found.items()
    }


def history(earlier, later, columns):
    versions = {}
    for order, rows in ((1, earlier), (0, later)):
        for r in rows:
            if day(r["last_update_date"]):
                key = (r["npi"], day(r["last_update_date"]))
                rank = (order, nulls_last(r, columns))
                if key not in versions or rank < versions[key][0]:
                    versions[key] = rank, r
    days = defaultdict(list)
    for npi, start in sorted(versions):
        days[npi].append(start)
    return {
        (npi, start, next((d for d in days[npi] if d > start), None), *[r[c] for c in columns if c != "npi"])
        for (npi, start), (_, r) in versions.items()
    }


def changes(earlier, later, earlier_columns, columns):
    was, now = current(earlier, earlier_columns), current(later, columns)
    inactive = lambda r: day(r["deactivation_date"]) is not None and day(r["reactivation_date"]) is None
    found = set()
    for npi in {*was, *now}:
        a, b = was.get(npi), now.get(npi)
        if a is None or b is None:
            found.add((npi, "removed" if b is None else "added", (), (a if b is None else b)["state"]))
            continue
        differing = tuple(c for c in columns if (a[c] or None) != (b[c] or None))
        if differing:
            change = "changed" if inactive(a) == inactive(b) else "deactivated" if inactive(b) else "reactivated"
            found.add((npi, change, differing, b["state"]))
    return found


def moves(earlier, later, earlier_columns, columns):
    was, now = current(earlier, earlier_columns), current(later, columns)
    pairs = Counter()
    for npi in {*was} & {*now}:
        a, b = was[npi], now[npi]
        if is_physician(a) and is_physician(b):
            pairs[state_code(a["state"]), state_code(b["state"])] += 1
    return {(a, b, n) for (a, b), n in pairs.items() if a and b and a != b}


def broken_rules(row, listed):
    digits = [int(c) for c in "80840" + row["npi"]] if re.fullmatch("[0-9]{10}", row["npi"] or "") else None
    doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits or []))]
    enumerated, deactivated, reactivated = [day(row[c]) for c in LIFECYCLE_DATES]
    before = lambda a, b: a is not None and b is not None and a < b
    broken = {
        "npi": digits is None or sum(doubled) % 10 != 0,
        "malformed_date": any(row[c] and day(row[c]) is None for c in LIFECYCLE_DATES),
        "date_order": before(deactivated, enumerated) or before(reactivated, deactivated),
        "unknown_code": any(c not in listed for c in codes(row)),
        "no_code": not codes(row),
    }
    return [rule for rule, is_broken in broken.items() if is_broken]


def retention(rows, as_of):
    counts = defaultdict(lambda: [0, 0])
    for r in filter(is_physician, rows):
        enumerated, deactivated, reactivated = [day(r[c]) for c in LIFECYCLE_DATES]
        for years in range(1, 200) if enumerated else ():
            year = enumerated.year + years
            leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
            on = dt.date(year, 2, 28) if (enumerated.month, enumerated.day) == (2, 29) and not leap else enumerated.replace(year=year)
            if on > as_of:
                break
            gone = deactivated is not None and deactivated <= on and (reactivated is None or reactivated > on)
            counts[enumerated.year, years][0] += 1
            counts[enumerated.year, years][1] += not gone
    return {(*key, n, active, active / n) for key, (n, active) in counts.items()}


def site(key):
    found = []
    for name, value in zip(ADDRESS_COLUMNS, key):
        words = [w for w in (value or "").upper().split(" ") if w]
        if name.startswith("address_line"):
            words = ["STE" if w == "SUITE" else w for w in words]
        text = " ".join(words)
        if name == "postal_code" and re.fullmatch("[0-9]{5}-?[0-9]{4}", text):
            text = text[:5]
        found.append(text or None)
    return tuple(found)


def address_variants(rows):
    sizes = Counter(address(r) for r in rows if is_physician(r))
    sites = Counter(site(a) for a in sizes)
    return {(*a, n, *site(a), sites[site(a)]) for a, n in sizes.items() if any(site(a)) and sites[site(a)] > 1}


def networks(rows):
    rows = [r for r in rows if is_physician(r) and any(v is not None for v in address(r)) and r["npi"] is not None]
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for r in rows:
        for shared in [("npi", r["npi"])] + [("phone", r["practice_phone"])] * bool(r["practice_phone"]):
            parent[top(shared)] = top(("practice", address(r)))
    smallest, members = {}, defaultdict(set)
    for r in rows:
        network = top(("practice", address(r)))
        smallest[network] = min(smallest.get(network, r["npi"]), r["npi"])
        members[network].add(address(r))
    return {(*a, smallest[network], len(found)) for network, found in members.items() for a in found}


def practice_growth(earlier, later, earlier_columns, columns):
    places = []
    for rows, order in ((earlier, earlier_columns), (later, columns)):
        at = defaultdict(set)
        for npi, r in current(rows, order).items():
            gone = day(r["deactivation_date"]) is not None and day(r["reactivation_date"]) is None
            if is_physician(r) and not gone and any(site(address(r))):
                at[site(address(r))].add(npi)
        places.append(at)
    found = set()
    for key in {*places[0], *places[1]}:
        was, now = places[0][key], places[1][key]
        if was != now:
            change = "opened" if not was else "closed" if not now else "grew" if len(now) > len(was) else "shrank" if len(now) < len(was) else "same_size"
            found.add((*key, len(was), len(now), len(now - was), len(was - now), change))
    return found


def active(row, on):
    enumerated, deactivated, reactivated = [day(row[c]) for c in LIFECYCLE_DATES]
    back = reactivated is not None and reactivated <= on
    return enumerated is not None and enumerated <= on and (deactivated is None or deactivated > on or back)


def directory(rows, columns, taxonomy, on):
    known = defaultdict(list)
    for t in taxonomy:
        known[t["code"]].append(tuple((v is not None, (v or "").encode(), v) for v in (t["classification"], t["specialization"])))
    found = set()
    for npi, r in current(rows, columns).items():
        if is_physician(r) and active(r, on):
            slots = [i for i in range(1, 16) if r[f"taxonomy_code_{i}"]]
            slot = next((i for i in slots if r[f"primary_taxonomy_switch_{i}"] == "Y"), slots[0])
            code = r[f"taxonomy_code_{slot}"]
            classification, specialization = [v[-1] for v in max(known[code])]
            names = [r[c] for c in ("organization_name", "last_name", "first_name", "credential")]
            found.add((npi, *names, code, classification, specialization, *address(r), r["practice_phone"]))
    return found


def reconciled(rows, columns, lines):
    reported = defaultdict(lambda: dt.date.min)
    for line in lines:
        reported[line["npi"]] = max(reported[line["npi"]], day(line["deactivation_date"]) or dt.date.min)
    found = set()
    for npi, r in current(rows, columns).items():
        enumerated, deactivated, reactivated = [day(r[c]) for c in LIFECYCLE_DATES]
        corrected = reported[npi] > (deactivated or dt.date.min)
        if corrected:
            deactivated = reported[npi]
            reactivated = reactivated if reactivated and reactivated >= deactivated else None
        found.add((npi, r["state"], enumerated, deactivated, reactivated, corrected))
    return found


def shared_licences(rows, columns):
    holders = defaultdict(dict)
    for npi, r in current(rows, columns).items():
        name = tuple("".join(c.upper() if c.isascii() else c for c in r[n] or "").strip(" ") for n in ("last_name", "first_name"))
        for i in (1, 2, 3):
            number = re.sub("[^A-Za-z0-9]", "", r[f"license_number_{i}"] or "").upper()
            if number and state_code(r[f"license_state_{i}"]):
                holders[state_code(r[f"license_state_{i}"]), number][npi] = name
    return {(*key, tuple(sorted(held)), len(set(held.values())) == 1 and all(min(held.values()))) for key, held in holders.items() if len(held) > 1}


def classification_of(taxonomy):
    found = {}
    for t in taxonomy:
        found[t["code"]] = max(found.get(t["code"]) or "", t["classification"] or "", key=str.encode) or None
    return found


def specialty_gaps(rows, columns, taxonomy, on):
    classes = classification_of(taxonomy)
    listed = {c for code, c in classes.items() if (code or "").startswith("20") and c}
    counts = Counter()
    for r in current(rows, columns).values():
        if active(r, on) and (r["country_code"] or "US") == "US" and re.fullmatch("[0-9]{5}(-?[0-9]{4})?", r["postal_code"] or ""):
            held = {classes[c] for c in codes(r) if c.startswith("20")}
            for c in listed:
                counts[r["postal_code"][:3], c] += c in held
    return {(*key, n) for key, n in counts.items()}


def specialty_pairs(rows, taxonomy):
    classes = classification_of(taxonomy)
    practices = defaultdict(lambda: defaultdict(set))
    for r in filter(is_physician, rows):
        held = practices[address(r)][r["npi"]]
        for slot in TAXONOMY_SLOTS:
            if not r[slot]:
                break
            held.add(classes[r[slot]])
    practices = [held for key, held in practices.items() if any(v is not None for v in key) and len(held) > 1]
    single, pairs = Counter(), Counter()
    for held in practices:
        found = {c for some in held.values() for c in some if c}
        single.update(found)
        pairs.update({(a, b) for x in held for y in held if x != y for a in held[x] if a for b in held[y] if b and a.encode() < b.encode()})
    return {(a, b, n, single[a], single[b], n * len(practices) / (single[a] * single[b])) for (a, b), n in pairs.items()}

"""Row-by-row brute-force versions of the set-based jobs, for testing them on small data."""

from __future__ import annotations

import duckdb
import pandas as pd


def load(data_dir: str, name: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").df()


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def replay_bench(data_dir: str):
    """Apply bench events one at a time in seq order.

    Returns (pairs, final_flags, print_counts): the set of (print seq, slide id)
    printed, each tracked slide's flag after all events, and slides per print.
    """
    slides = load(data_dir, "tracked_slides")
    events = load(data_dir, "bench_events").drop_duplicates(subset=["seq"]).sort_values("seq")
    flag = {r.slide_id: _none(r.to_print) for r in slides.itertuples()}
    by_block: dict[str, list[str]] = {}
    for r in slides.itertuples():
        if _none(r.block_id) is not None:
            by_block.setdefault(r.block_id, []).append(r.slide_id)
    pairs = set()
    counts = {}
    for e in events.itertuples():
        if e.kind == "toggle":
            if _none(e.slide_id) is not None and _none(e.to_print) is not None and e.slide_id in flag:
                flag[e.slide_id] = bool(e.to_print)
        elif e.kind == "print":
            n = 0
            for sid in by_block.get(e.block_id, []):
                if flag[sid] is True:
                    pairs.add((int(e.seq), sid))
                    n += 1
                flag[sid] = False
            counts[int(e.seq)] = n
    return pairs, flag, counts


def _clean(code):
    if code is None:
        return None
    return code.strip(" \t\r\n\x0b\x0c").upper()


def replay_scans(data_dir: str):
    """Classify, attribute and run the tray state machine scan by scan.

    Returns (attribution, events): seq -> username, and a set of event tuples
    (seq, event, station, username, tray, tray_mode, slide_id, location_id).
    """
    scans = load(data_dir, "scan_log").drop_duplicates(subset=["seq"]).sort_values("seq")
    staff = load(data_dir, "lab_staff")
    users = {}
    for r in staff.itertuples():
        if _none(r.user_id) is not None:
            name = _none(r.username)
            if r.user_id not in users or (name is not None and (users[r.user_id] is None or name < users[r.user_id])):
                users[r.user_id] = name
    prefixes = {"SBDG": "badge", "SLTR": "tray", "HSLD": "slide", "LOCN": "location", "HBLK": "block"}
    user = {}
    state = {}
    attribution = {}
    events = set()
    for r in scans.itertuples():
        st = r.station
        control = _none(r.control)
        code = _clean(_none(r.barcode))
        kind = "control" if control is not None else prefixes.get((code or "")[:4], "unknown")
        if kind == "badge":
            name = users.get(code[4:])
            if name is not None and name.strip() != "":
                user[st] = name
        if control == "logout":
            user[st] = None
        who = user.get(st)
        attribution[int(r.seq)] = who
        s = state.get(st, {"state": "Idle"})
        if kind == "control":
            state[st] = {"state": "Idle"}
            continue
        if who is None or kind in ("badge", "unknown", "block"):
            continue
        mode = s.get("mode")
        if s["state"] == "Idle":
            if kind == "tray":
                state[st] = {"state": "Loaded", "tray": code, "mode": _none(r.tray_mode)}
            continue
        base = (st, who, s["tray"], mode)
        if kind == "slide":
            if s["state"] == "Loaded" and mode == "new":
                events.add((int(r.seq), "open", st, who, s["tray"], mode, None, None))
            events.add((int(r.seq), "add", st, who, s["tray"], mode, code, None))
            state[st] = dict(s, state="Filling")
        elif kind == "location":
            ev = "move" if s["state"] == "Loaded" else "close"
            events.add((int(r.seq), ev, st, who, s["tray"], mode, None, code))
            state[st] = {"state": "Idle"}
        del base
    return attribution, events


def replay_trays(data_dir: str):
    """Apply the replayed tray events one at a time to fillings and slides.

    Returns (fillings, slides): distribution_id -> (tray, status, location_id,
    ready_at, located_by) and slide_id -> (distribution_id, status, status_code).
    """
    _, events = replay_scans(data_dir)
    scans = load(data_dir, "scan_log").drop_duplicates(subset=["seq"])
    when = {int(r.seq): r.event_at for r in scans.itertuples()}
    fill = {}
    opened_at = {}
    for r in load(data_dir, "tray_fillings").itertuples():
        fill[int(r.distribution_id)] = [_none(r.tray), _none(r.status), _none(r.location_id),
                                        _none(r.ready_at), _none(r.located_by)]
    slides = {}
    for r in load(data_dir, "tracked_slides").itertuples():
        d = _none(r.distribution_id)
        slides[r.slide_id] = [int(d) if d is not None else None, _none(r.status), _none(r.status_code)]
    opens = sorted(e[0] for e in events if e[1] == "open")
    base = max(fill) + 1 if fill else 1
    lo = opens[0] if opens else 0
    session = {}
    order = {"open": 0, "add": 1, "close": 2, "move": 2}
    for seq, ev, st, who, tray, mode, slide, loc in sorted(events, key=lambda e: (e[0], order[e[1]])):
        def current():
            ids = [i for i, f in fill.items() if f[0] == tray and opened_at.get(i, -1) < seq]
            return max(ids) if ids else None
        if ev == "open":
            new = base + seq - lo
            fill[new] = [tray, "PendingLocation", "Location Being Assigned",
                         pd.Timestamp(when[seq]).floor("s").to_pydatetime(), None]
            opened_at[new] = seq
            session[st] = new
            continue
        target = session.get(st) if mode == "new" and ev in ("add", "close") and st in session else current()
        if ev in ("close", "move"):
            session.pop(st, None)
        if target is None:
            continue
        if ev == "add":
            if slide in slides:
                slides[slide] = [target, "ReadyForCourier", "$itpl"]
        elif ev == "close":
            fill[target][1] = "Ready For Courier"
            fill[target][2] = loc
            fill[target][3] = pd.Timestamp(when[seq]).floor("s").to_pydatetime()
            fill[target][4] = who
            for v in slides.values():
                if v[0] == target:
                    v[2] = "$rfc"
        else:
            fill[target][2] = loc
            fill[target][4] = who
    return ({k: tuple(v) for k, v in fill.items()}, {k: tuple(v) for k, v in slides.items()})

"""Profile queries (rig days, report latency, extension mix, truth coverage)
against plain-Python versions computed from the same inputs."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from helpers import data_root
from welldex.operators import dossiers, evaluation, reports
from welldex.plans import dossier_jobs, report_jobs, truth_jobs

FOLDERS = ["odd", "sf0.01"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rig_days_by_rig(spark, folder):
    d = os.path.join(data_root(), folder)
    events = report_jobs.report_events(spark, d)
    got = {(r["rig"], r["wellbore"]): r for r in _rows(reports.rig_days_by_rig(events))}
    groups = defaultdict(list)
    for e in _rows(events):
        if e["error"] is None:
            groups[(e["rig"], e["wellbore"])].append(e["date"])
    assert set(got) == set(groups)
    for key, dates in groups.items():
        days = {x for x in dates if x != "unknown"}
        r = got[key]
        assert (r["reports"], r["days"]) == (len(dates), len(days))
        assert r["first_date"] == (min(days) if days else None)
        assert r["last_date"] == (max(days) if days else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_latency(spark, folder):
    d = os.path.join(data_root(), folder)
    events = report_jobs.report_events(spark, d, keep=("modified",))
    got = {r["wellbore"]: r for r in _rows(reports.report_latency(events))}
    delays = defaultdict(list)
    for e in _rows(events):
        if e["error"] is None and e["date"] != "unknown":
            day = dt.date.fromisoformat(e["date"])
            delays[e["wellbore"]].append((e["modified"].date() - day).days)
    assert set(got) == set(delays)
    for w, ds in delays.items():
        r = got[w]
        assert r["reports"] == len(ds)
        assert (r["min_delay_days"], r["max_delay_days"]) == (min(ds), max(ds))
        assert r["avg_delay_days"] == pytest.approx(sum(ds) / len(ds))
        assert r["late_reports"] == sum(1 for x in ds if x > reports.LATE_REPORT_DAYS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_extension_mix_by_well(spark, folder):
    d = os.path.join(data_root(), folder)
    items = dossier_jobs.dossier_items(spark, d)
    got = {(r["well"], r["ext"]): r["n"] for r in _rows(dossiers.extension_mix_by_well(items))}
    want = Counter((i["well"], i["ext_norm"].strip().lower()) for i in _rows(items)
                   if i["type"].strip().lower() == "file")
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_truth_coverage_by_wellbore(spark, folder):
    d = os.path.join(data_root(), folder)
    events = reports.generated_events(report_jobs.report_events(spark, d))
    truth = truth_jobs.latest_truth(spark, d)
    got = {r["wellbore"]: r for r in _rows(evaluation.truth_coverage_by_wellbore(events, truth))}
    labelled = {(t["well"], t["date"]) for t in _rows(truth)}
    days = defaultdict(set)
    for e in _rows(events):
        if e["date"] != "unknown":
            days[e["wellbore"]].add(e["date"])
    assert set(got) == set(days)
    for w, ds in days.items():
        n_lab = sum(1 for x in ds if (w, x) in labelled)
        r = got[w]
        assert (r["reported_days"], r["labelled_days"], r["unlabelled_days"]) == (len(ds), n_lab, len(ds) - n_lab)
        assert r["coverage"] == pytest.approx(n_lab / len(ds))


def _python_section_summary(content: str):
    """The summary of one YAML document, decoded here with PyYAML on its own."""
    import yaml
    try:
        doc = yaml.safe_load(content)
    except yaml.YAMLError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("events"), list) or not doc["events"]:
        return None
    section = doc.get("section") if isinstance(doc.get("section"), dict) else {}
    well = doc.get("well") if isinstance(doc.get("well"), dict) else {}
    days, ends = set(), []
    for ev in doc["events"]:
        if not isinstance(ev, dict):
            continue
        d = ev.get("date")
        text = d.isoformat() if isinstance(d, dt.date) else d
        if isinstance(text, str):
            try:
                dt.date.fromisoformat(text)
                if len(text) == 10:
                    days.add(text)
            except ValueError:
                pass
        e = ev.get("depth_end_md")
        if isinstance(e, (int, float)) and not isinstance(e, bool) and e != -999.99:
            ends.append(float(e))
    planned = section.get("planned_td_md")
    planned = float(planned) if isinstance(planned, (int, float)) and not isinstance(planned, bool) else None
    name = well.get("name")
    return {"well": name.strip() if isinstance(name, str) else None,
            "section": section.get("name") if isinstance(section.get("name"), str) else None,
            "planned_td_md": planned, "events": len(doc["events"]), "labelled_days": len(days),
            "first_date": min(days) if days else None, "last_date": max(days) if days else None,
            "deepest_end_md": max(ends) if ends else None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_section_depth_summary(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r["path"]: r for r in _rows(truth_jobs.section_depth_summary(spark, d))}
    docs = _rows(spark.read.parquet(os.path.join(d, "section_docs.parquet")))
    want = {}
    for doc in docs:
        s = _python_section_summary(doc["content"])
        if s is not None:
            want[doc["path"]] = s
    assert set(got) == set(want)
    for path, w in want.items():
        r = got[path]
        for k, v in w.items():
            assert r[k] == (pytest.approx(v) if isinstance(v, float) else v), (path, k)
        reaches = None if w["planned_td_md"] is None or w["deepest_end_md"] is None \
            else w["deepest_end_md"] >= w["planned_td_md"]
        assert r["reaches_td"] == reaches


@pytest.mark.parametrize("folder", FOLDERS)
def test_bucket_mix_by_year(spark, folder):
    import re
    d = os.path.join(data_root(), folder)
    items = dossier_jobs.dossier_items(spark, d)
    got = {(r["well"], r["bucket"], r["year"]): r["n"] for r in _rows(dossiers.bucket_mix_by_year(items))}
    year_re = re.compile(r"(?<![0-9])(19[5-9][0-9]|20[0-4][0-9])(?![0-9])")
    want = Counter()
    for i in _rows(items):
        m = year_re.search(i["path"].replace("\\", "/"))
        want[(i["well"], i["bucket"], int(m.group(1)) if m else None)] += 1
    assert got == dict(want)
    assert any(k[2] is not None for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rig_move_timeline(spark, folder):
    d = os.path.join(data_root(), folder)
    events = report_jobs.report_events(spark, d)
    got = sorted((r["rig"], r["move"], r["wellbore"], r["first_date"], r["last_date"], r["days"],
                  r["previous_wellbore"]) for r in _rows(reports.rig_move_timeline(events)))
    stays = defaultdict(set)
    for e in _rows(events):
        if e["error"] is None and e["rig"] != "unknown" and e["date"] != "unknown":
            stays[(e["rig"], e["wellbore"])].add(e["date"])
    per_rig = defaultdict(list)
    for (rig, wb), days in stays.items():
        per_rig[rig].append((min(days), wb, max(days), len(days)))
    want = []
    for rig, rows in per_rig.items():
        rows.sort(key=lambda r: (r[0], r[1]))
        for i, (first, wb, last, n) in enumerate(rows):
            want.append((rig, i + 1, wb, first, last, n, rows[i - 1][1] if i else None))
    assert got == sorted(want)
    assert want


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_folder_depth_profile(spark, folder):
    from welldex.plans import catalog_jobs
    d = os.path.join(data_root(), folder)
    got = {r["top_folder"]: r for r in _rows(catalog_jobs.catalog_folder_depth_profile(spark, d))}
    per = defaultdict(list)
    for r in _rows(catalog_jobs.exclude_folders(spark, d)):
        p = r["path"].replace("\\", "/")
        if p.endswith("/"):
            p = p[:-1]
        per[r["top_folder"]].append((p.count("/"), len(r["name"])))
    assert set(got) == set(per)
    for top, vals in per.items():
        r, depths, names = got[top], [v[0] for v in vals], [v[1] for v in vals]
        assert (r["rows"], r["min_depth"], r["max_depth"], r["max_name_len"]) == (
            len(vals), min(depths), max(depths), max(names))
        assert r["avg_depth"] == pytest.approx(sum(depths) / len(depths))
        assert r["avg_name_len"] == pytest.approx(sum(names) / len(names))


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_field_completeness(spark, folder):
    import xml.etree.ElementTree as ET
    d = os.path.join(data_root(), folder)
    got = {r["wellbore"]: r for r in _rows(report_jobs.report_field_completeness(spark, d))}
    events = {e["path"]: e for e in _rows(report_jobs.report_events(spark, d)) if e["error"] is None}
    files = _rows(spark.read.parquet(os.path.join(d, "report_files.parquet")).select("path", "content"))
    per = defaultdict(list)
    for f in files:
        e = events.get(f["path"])
        if e is None:
            continue
        texts = {}
        for el in ET.fromstring(bytes(f["content"])).iter():
            tag = el.tag.lower() if isinstance(el.tag, str) else ""
            text = (el.text or "").strip()
            if text:
                texts.setdefault(tag, text)

        def first(suffix):
            return next((t for tag, t in texts.items() if tag.endswith(suffix.lower())), None)

        def number(t):
            try:
                return float(t.strip())
            except (AttributeError, ValueError):
                return None

        per[e["wellbore"]].append({
            "operator": first("nameOperator") is not None or first("operator") is not None,
            "rig": e["rig"] != "unknown", "spud_date": first("dTimSpud") is not None,
            "hole_size": number(first("diaHole")) is not None, "md": e["md"] is not None,
            "summary": e["summary"] != ""})
    assert set(got) == set(per)
    for wb, flags in per.items():
        r = got[wb]
        assert r["reports"] == len(flags)
        for k in flags[0]:
            assert r[f"{k}_found"] == pytest.approx(sum(f[k] for f in flags) / len(flags)), (wb, k)

"""Sequential, single-process versions of the lexicon jobs, used as test oracles.

Each function reads the Parquet tables with pyarrow and computes the job's
result with plain Python loops, written straight from the job's definition
rather than from the Spark code. They are slow and hold everything in
memory, which is fine for the small test tables.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from sparklex.functions import html as H

WORD = r"\p{L}\p{M}\p{Nd}_"
PUNCT = "!\"$&'(),./:;<>?@[]{|}‘’“”"


def table(data_dir, name, columns=None):
    return pq.read_table(f"{data_dir}/{name}.parquet", columns=columns).to_pylist()


def clean(text, lower=True):
    t = regex.sub(r"[0-9]", " ", text)
    if lower:
        t = t.lower()
    t = regex.sub(rf"(?<![{WORD}])[A-Za-z0-9_](?![{WORD}])", " ", t)
    t = regex.sub(r"\([^)]*\)", " ", t)
    t = "".join(" " if ch in PUNCT else ch for ch in t)
    t = regex.sub(r"\A-|-\Z|(?<![A-Za-z0-9_])-(?![A-Za-z0-9_])", " ", t)
    t = regex.sub(rf"(?<![{WORD}])ke-", "ke", t)
    t = regex.sub(r"[ \t\n\x0b\f\r]+", " ", t).strip(" ")
    return t


def documents(data_dir):
    seen = {}
    for r in table(data_dir, "news_articles", ["doc_id", "article"]):
        seen.setdefault(r["doc_id"], r["article"])
    return seen


def tokens(data_dir, lower=True):
    out = []
    for doc_id, art in documents(data_dir).items():
        if art is None:
            continue
        c = clean(art, lower)
        if c == "":
            continue
        for i, w in enumerate(c.split(" ")):
            out.append((doc_id, i, w))
    return out


def latest(rows, key, order=("fetched_at", "fetch_id")):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in key) if isinstance(key, tuple) else r[key]
        o = tuple(r[c] for c in order)
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def clean_definition(s):
    s = regex.sub(r"[؀-ۿݐ-ݿ]", "", s)
    s = "".join(ch for ch in s if ch.isalpha() or ch.isnumeric() or ch.isdigit() or ch == "_"
                or ch.isspace() or ch in "[].:~-")
    return s.strip()


def parse_page(status, body):
    """The four dictionary fields of one page, from their definitions."""
    if status != 200:
        return "-", None, "-", "-"
    root = H.parse(body or "")
    els = list(root.iter())
    tab = next((e for e in els if e.tag == "div" and "tab-content" in (e.attrs.get("class") or "").split()), None)
    definition = "-" if tab is None else clean_definition(tab.text())
    if any(e.tag == "b" and "Tiada maklumat tesaurus" in e.text() for e in els):
        tags = None
    else:
        got = []
        for e in els:
            if e.tag == "font" and e.attrs.get("color") == "blue":
                i = next((x for x in e.iter() if x.tag == "i" and x is not e), None)
                if i is not None:
                    got.append(i.text())
            if e.tag == "i":
                f = next((x for x in e.iter() if x.tag == "font" and x is not e
                          and x.attrs.get("color") == "blue"), None)
                if f is not None:
                    got.append(f.text())
        tags = sorted({g.rstrip(",").rstrip(":") for g in got})
    bold = [e for e in els if e.tag == "span" and "font-weight:bold;" in (e.attrs.get("style") or "")]
    if len(bold) == 0:
        root_word = "-"
    elif len(bold) == 1:
        root_word = regex.sub(r"\p{Nd}", "", bold[0].text()).strip()
    else:
        root_word = None
    derived = "-"
    for idx, e in enumerate(els):
        if e.tag == "b" and "".join(e.strings()) == "Kata Terbitan : ":
            nxt = next((x for x in els[idx + 1:] if x.tag == "i"), None)
            anchors = [] if nxt is None else [a.text() for a in nxt.iter() if a.tag == "a"]
            derived = ", ".join(anchors) if anchors else "-"
            break
    return definition, tags, root_word, derived


def parsed_pages(data_dir):
    rows = table(data_dir, "dict_pages")
    out = {}
    for url, r in latest(rows, "url").items():
        d, t, k, kt = parse_page(r["status"], r["body"])
        out[url] = dict(url=url, word=r["word"], status=r["status"], fetched_at=r["fetched_at"],
                        fetch_id=r["fetch_id"], definition=d, pos_tags=t, kata_dasar=k, kata_terbitan=kt)
    return out


def pages_by_word(data_dir):
    return latest(list(parsed_pages(data_dir).values()), "word")


def band(counts):
    real = {t: n for t, n in counts.items() if t != "-"}
    hi = max(real.values()) if real else None
    lo = min(real.values()) if real else None
    out = {}
    for t, n in counts.items():
        if t == "-":
            out[t] = "-"
        elif n == hi:
            out[t] = "High"
        elif n == lo:
            out[t] = "Low"
        else:
            out[t] = "Moderate"
    return out


def lexicon(data_dir, sentiment=None):
    """Rows of the tagged, enriched lexicon (one per occurrence and tag)."""
    toks = tokens(data_dir)
    pages = pages_by_word(data_dir)
    rows = []
    for doc_id, pos, w in toks:
        p = pages.get(w)
        if p is None:
            d1, tags, kd, kt = "Definition not found", None, "-", "-"
        else:
            d1, tags, kd, kt = p["definition"], p["pos_tags"], p["kata_dasar"], p["kata_terbitan"]
        d2 = "-" if d1 is None or d1 == "" else d1
        for tag in (tags if tags else ["-"]):
            nv = 0 if kt is None or kt == "-" else len(kt.split(","))
            n = len(w)
            cat = "short" if n <= 4 else "medium" if n <= 8 else "long"
            rows.append(dict(doc_id=doc_id, pos=pos, words=w, lookup_definition=d1, definition=d2,
                             pos_tag=tag, kata_dasar=kd, kata_terbitan=kt, num_variations=nv,
                             word_length=n, length_category=cat))
    bands = band(Counter(r["pos_tag"] for r in rows))
    for r in rows:
        r["freq_of_use"] = bands[r["pos_tag"]]
        if sentiment is not None:
            r["sentiment"] = sentiment(r["words"])
    return rows


def hash_label(w):
    if w is None:
        return None
    return ("negative", "neutral", "positive")[int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 3]


def title(w):
    return w[:1].upper() + w[1:].lower()


TYPES = (
    ("People", ("orang", "individu", "lahir", "biografi", "kelahiran")),
    ("Location", ("bandar", "kampung", "negeri", "wilayah", "daerah", "jalan")),
    ("Organisation", ("syarikat", "perusahaan", "organisasi", "korporasi")),
    ("Product", ("produk", "jenama", "barang")),
)


def entity_pages(data_dir):
    import json
    out = []
    for r in table(data_dir, "encyclopedia_responses"):
        if r["status"] != 200 or r["response"] is None:
            continue
        try:
            j = json.loads(r["response"])
            pages = j["query"]["pages"]
            if not isinstance(pages, dict):
                continue
        except Exception:
            continue
        for k, p in pages.items():
            if "missing" in p:
                continue
            cats = [c.get("title") for c in (p.get("categories") or [])]
            out.append(dict(request_id=r["request_id"], page_key=k, title=p.get("title"),
                            categories=cats, extract=p.get("extract", "") or ""))
    return out


def typed_pages(data_dir):
    out = set()
    for p in entity_pages(data_dir):
        low = [(c or "").lower() for c in p["categories"]]
        typ = next((name for name, kws in TYPES if any(k in c for c in low for k in kws)), None)
        summary = p["extract"].split("\n", 1)[0]
        if typ and summary:
            out.add((p["title"], typ, summary))
    return out


def candidates(data_dir):
    return [(d, p, w) for d, p, w in tokens(data_dir, lower=False) if regex.search("[A-Z]", w)]


def phrases(data_dir):
    by_doc = defaultdict(list)
    for d, p, w in candidates(data_dir):
        by_doc[d].append((p, w))
    out = []
    for d, lst in by_doc.items():
        lst.sort()
        for i in range(len(lst)):
            for n in range(2, 6):
                if i + n <= len(lst):
                    out.append((d, lst[i][0], n, "_".join(title(w) for _, w in lst[i:i + n])))
    return out


def entities(data_dir):
    typed = typed_pages(data_dir)
    words = {title(w) for _, _, w in candidates(data_dir)}
    phr = {p.replace("_", " ") for *_, p in phrases(data_dir)}
    return {(t, ti, s) for ti, t, s in typed if ti in words or ti in phr}


def feed_rows(data_dir):
    rows = table(data_dir, "lexicon_feed")
    rows.sort(key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"]))
    return rows


COLS = ("words", "definition", "pos_tag", "freq_of_use", "kata_dasar", "kata_terbitan",
        "num_variations", "word_length", "length_category", "sentiment", "entity_type")


def stem(w):
    if w == "":
        return None
    if len(w) <= 3:
        return w
    return w[0] + "".join(c for c in w[1:] if c not in "aeiou")


def word_store(data_dir):
    """Key and record of every word, loading the feed row by row."""
    keys = {r["words"]: (r["seq"], r["key"]) for r in table(data_dir, "word_keys")}
    top = max((s for s, _ in keys.values()), default=0)
    recs = {}
    for r in feed_rows(data_dir):
        w = r["words"]
        if w is None or w == "":
            continue
        if w not in keys:
            top += 1
            keys[w] = (top, f"{stem(w)}_{top}")
        if w not in recs:
            recs[w] = {c: r[c] for c in COLS}
            recs[w]["_tags"] = []
        t = r["pos_tag"]
        if t and t not in recs[w]["_tags"]:
            recs[w]["_tags"].append(t)
    out = {}
    for w, rec in recs.items():
        fields = {c: rec[c] for c in COLS}
        if rec["_tags"]:
            fields["pos_tag"] = ",".join(rec["_tags"])
        out[w] = (keys[w][1], fields)
    return out


def graph(data_dir):
    nodes = (("words", ("definition", "kata_dasar", "entity_type", "sentiment")),
             ("kata_terbitan", ("num_variations",)), ("pos_tag", ("freq_of_use",)),
             ("word_length", ("length_category",)))
    verts, edges = {}, set()
    for r in feed_rows(data_dir):
        for label, props in nodes:
            if r[label] is not None:
                verts[(label, r[label])] = {p: r[p] for p in props}
        for rel, dst in (("CAN_BE", "kata_terbitan"), ("IS_A", "pos_tag"), ("HAS_A", "word_length")):
            if r["words"] is not None and r[dst] is not None:
                edges.add(("words", r["words"], rel, dst, r[dst]))
    return verts, edges

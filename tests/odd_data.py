"""Edge-case rows for every table. All data is synthetic, including malformed files and payloads."""

import json
import random
from datetime import timedelta
from urllib.parse import quote_plus

from casemart.schema import CASE_TYPES
from tests.support import HEADER, utc

TYPES = [
    *CASE_TYPES,
    *(None, "", " \t", "nan", "Todos", " RECLAMAÇÃO\u00a0", "reclamac\u0327a\u0303o"),
    *("pedido\u2003DE  Vista", "ßa", "ǆak", "İSTİF", "ΟΔΟΣ", "Elo\u200bgio"),
]
AGENCIES = [
    *(
        None,
        "",
        "\x1f",
        "Órgão B",
        " Órgão\tB ",
        "órgão b",
        "Orgao B",
        "Orgão C",
        "Orgão CD",
    ),
    *(
        "Agência A",
        "agência A",
        "Ｚona",
        "😀",
        "\u0301",
        "x",
        "Junta\u200b de Rios",
        "Junta de Rios",
    ),
]
SUBJECTS = [
    *(None, "", " ", "Caixa  d'Água", "CAIXA D'A\u0301GUA"),
    *("ｚ", "😀", "a\r\nb", "a b", "x" * 900),
]
ISSUES = [
    *(None, "", "[]", "[ ]", " nan ", "['nan']", "['']", "NaN"),
    *('["pii"]', "['hate', 'pii']", "a[b]"),
]
TEXTS = [
    None,
    "",
    "null",
    'a,"b"\n\\',
    "y" * 5000 + " caixa\u00a0d'água",
    "caixa d'",
    "agua",
]
TIMESTAMPS = [
    *(
        "2025-11-02T08:30:00+00:00",
        "2025-11-02T05:30:00.000-03:00",
        "2025-11-02T09:30:00Z",
    ),
    *(
        "2025-12-31T23:30:00.5-03:00",
        "2026-01-01T00:00:00.000001+00:00",
        "2025-03-03T12:00:00Z",
    ),
    *(
        "2025-02-30T00:00:00+00:00",
        "2025-11-02T08:30:00",
        "2025-11-02 08:30:00+00:00",
        "sem data",
    ),
    *("2025-11-02T08:30:00.1234567Z", "2025-11-02T08:30:00Z\n", "2025-11-02T24:00:00Z"),
]

FULL_RECORD = "ep,ec, Luz ,c,Órgão  B,p,elogio,\"['pii']\",[]"
CSV_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\r\n\n",
    HEADER.encode(),
    f"{HEADER}\n{FULL_RECORD}\n{FULL_RECORD}\n".encode(),
    f"\ufeff\r\n{HEADER}\r\n\r\n{FULL_RECORD}\r\nshort,row\r\n,,,,,,,,".encode(),
    f'{HEADER}\r{FULL_RECORD}\r \r""\r'.encode(),
    f"{HEADER}\n{FULL_RECORD}\n".encode("latin-1"),
    f"{HEADER}\n{FULL_RECORD},more\n{FULL_RECORD}\n".encode(),
    f'{HEADER}\n{FULL_RECORD},more\n{FULL_RECORD}\na,"never\nclosed,'.encode(),
    HEADER.replace(",", ";").encode(),
    f'{HEADER}\n"a\r\nb","say ""hi""",back\\,"x"y"z",mid"dle, "gap",NA,"null", nan \n'.encode(),
    b'prompt,"tipo_manifestacao',
    b'"prompt,tipo_manifestacao',
    b"tipo_manifestacao,assunto,assunto, prompt\nElogio,first,second,third\n\xed\xa0\x80",
    b"tipo_manifestacao,assunto,assunto, prompt\nElogio,first,second,third\n",
    b"Assunto,tipo_manifestacao,,a.b`c,upload_id,_ingested_at,text,canal\n1,ELOGIO,2,3,4,5,6,web\n",
    b"canal,CANAL,tipo_manifestacao,canal\nweb,loud,,ignored\nN/A,\x00, elogio\n",
    b"tipo_manifestacao,b,i,d,big,s,e\n"
    b"x,TRUE,+7,.5,9223372036854775808,1 ,\n"
    b"x,fAlSe,-9223372036854775808,2E-3,1,1e,NA\n"
    b'x,,"007",5.\n',
]
OBJECT_KEYS = [
    *("a/b.csv", "a/b.csv", "a/lote 100% (1)+é.csv", "solo.csv", "a/_x/.hidden.csv"),
    *(
        "b//c:d*[1].csv",
        "../up.csv",
        "b/" + "é" * 300 + ".csv",
        "a/b.CSV",
        "a/b.csv.tmp",
        "/.csv",
    ),
]

START = utc("2025-11-02T08:20:00")


def make_s3_event_record(key, bucket="in", sequencer="1") -> dict:
    return {
        "s3": {
            "bucket": {"name": bucket},
            "object": {"key": key, "sequencer": sequencer},
        }
    }


def payload(*records) -> str:
    return json.dumps({"Records": records})


PAYLOADS = [
    payload(
        json.dumps(make_s3_event_record("in_a_string.csv")),
        make_s3_event_record('quoted"é.csv'),
    ),
    payload(make_s3_event_record("before_junk.csv")) + ",{}] junk",
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"Records": 5}',
        '{"Event": "TestEvent"}',
        payload(),
    ),
    payload(make_s3_event_record("a/b.csv"))[:-2],
    payload(make_s3_event_record("a/b.csv")) + " trailing",
    payload(make_s3_event_record("a/b.csv")).replace('"', "'"),
    payload(make_s3_event_record("a/b.csv")).replace("Records", "records"),
    payload(make_s3_event_record("a/b.csv")).replace("bucket", "Bucket"),
    f"[{payload(make_s3_event_record('a/b.csv'))}]",
    payload(None, 5, "text", {"s3": 1}, make_s3_event_record("second.csv")),
    payload(
        make_s3_event_record("a/b.csv", sequencer=None),
        make_s3_event_record("a/b.csv", sequencer=""),
    ),
    *(
        payload(make_s3_event_record(key))
        for key in (None, "", 12, {"a": "b.csv"}, "a%2Ecsv", "100%+x.csv")
    ),
    *(
        payload(make_s3_event_record(key))
        for key in ("%E9+x.csv", "%EF%BF%BD+x.csv", "%+1.csv", "x%2", "é+.csv")
    ),
    *(
        payload(make_s3_event_record("a/b.csv", bucket))
        for bucket in (None, "", 7, "IN")
    ),
]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    uploads = landing_files(rng)
    return {
        "raw_cases": raw_cases(rng),
        "landing_files": uploads,
        "arrival_events": arrival_events(rng, uploads),
        **make_published_star_tables(rng),
    }


def raw_cases(rng: random.Random) -> list[tuple]:
    column_values = [
        TEXTS,
        TEXTS,
        SUBJECTS,
        TEXTS,
        AGENCIES,
        TEXTS,
        TYPES,
        ISSUES,
        ISSUES,
    ]
    cases = [
        (rng.randrange(-5, 25), *map(rng.choice, column_values)) for _ in range(120)
    ]
    loads = [
        (timestamp, file) for timestamp in TIMESTAMPS for file in ("a.csv", "A.csv", "")
    ]
    loads += [("sem data", "undated.csv"), ("?", "undated.csv")]
    loads += [(TIMESTAMPS[0], "tie"), (TIMESTAMPS[1], "tie")]
    return [
        (*row, *rng.choice(loads)) for row in cases + rng.choices(cases[:12], k=300)
    ]


def random_csv(rng: random.Random, length: int = 30) -> bytes:
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        "NA",
        "1",
    ]
    body = "".join(rng.choices(fragments, k=rng.randrange(length)))
    return f"prompt,tipo_manifestacao,assunto,extra\n{body}".encode()


def landing_files(rng: random.Random) -> list[tuple]:
    contents = CSV_FILES * 2 + [random_csv(rng) for _ in range(60)]
    keys = ["a/b.csv"] * len(CSV_FILES) + rng.choices(OBJECT_KEYS, k=len(contents))
    timestamps = [
        START + timedelta(minutes=5 * rng.randrange(60), microseconds=rng.randrange(2))
        for _ in contents
    ]
    buckets = rng.choices(["in", "out"], k=len(contents))
    uploads = [
        (n, *row)
        for n, row in enumerate(zip(buckets, keys, timestamps, contents), start=-3)
    ]
    latest_ts = START + timedelta(days=1)
    return uploads + [
        (500 + n, "in", "a/last.csv", latest_ts, CSV_FILES[n]) for n in (4, 5, 8)
    ]


def arrival_events(rng: random.Random, uploads: list[tuple]) -> list[tuple]:
    events = [(n, START, text) for n, text in enumerate(PAYLOADS)]
    delays = [
        timedelta(minutes=m, microseconds=us) for m in (0, 15) for us in (-1, 0, 1)
    ]
    for upload_id, bucket, key, uploaded_at, _ in rng.choices(uploads, k=90):
        records = [
            make_s3_event_record(quote_plus(key, "/"), bucket, str(upload_id)),
            make_s3_event_record("other.csv"),
        ]
        records = rng.choice([records[:1], records, records[::-1]])
        events.append((upload_id, uploaded_at + rng.choice(delays), payload(*records)))
    return events + events[-5:]


def make_published_star_tables(rng: random.Random) -> dict[str, list]:
    timestamps = [
        utc("2025-01-20T02:00:00") + timedelta(hours=17 * n) for n in range(110)
    ]
    timestamps = [ts for ts in timestamps if ts.month != 2 or ts.day < 3] + [
        utc("2025-03-03T12:00:00")
    ]
    time_rows = [
        (ts, ts.year, ts.month, ts.day, ts.isoweekday() % 7 + 1) for ts in timestamps
    ]
    time_rows += [
        (None,) * 5,
        (None, 2025, None, 3, 2),
        time_rows[0],
        (timestamps[1], None, 1, None, None),
    ]
    labels = ["none", "None", "pii", "Hate, PII,pii", " ,\u00a0hate\x1f", ""]
    agencies = (*AGENCIES[2:-3], "", "Extinto", "Órgão B", None, None)
    members = {
        "pub_dim_tipo": [
            (name,) for name in (None, "", *CASE_TYPES, "Todos", "Elogio", None)
        ],
        "pub_dim_orgao": [(name,) for name in agencies],
        "pub_dim_safety": [(a, b) for a in labels for b in labels[:3]]
        + [("none", "none")],
        "pub_dim_tempo": time_rows,
    }
    foreign_keys = [[None, 900, *range(-1, len(rows) - 2)] for rows in members.values()]
    foreign_keys[2].remove(None)
    subjects = SUBJECTS + [f"assunto {n}" for n in range(40)]
    fact_rows = []
    for _ in range(1500):
        row = [*map(rng.choice, foreign_keys)]
        agency_subjects = subjects[(row[1] or 0) % 6 * 8 :][:10]
        fact_rows.append(
            (
                *row,
                rng.choice(
                    rng.choice(
                        [agency_subjects, agency_subjects, agency_subjects, subjects]
                    )
                ),
                1,
            )
        )
    fact_rows += [(1, 3, 0, 60, "onda", 1)] * 40
    dimensions = {
        name: [(n - 1, *row) for n, row in enumerate(members[name])] for name in members
    }
    return {"pub_fato": fact_rows, **dimensions}

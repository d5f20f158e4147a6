"""Small source tables of edge cases: nulls, duplicates, hot keys, extreme numbers and malformed JSON.

All names, contact data and credentials here are synthetic test data, and any corruption is intentional.
"""

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import rules

IDS = [-(2**63), -5, 0, *range(1, 56), 2**31, 2**63 - 1]
NAMES = ["Inés", "Tomás", "Úrsula", "In?s", "INÉS", "Ine\u0301s", "Inés ", "", "Zo?"]
SURNAMES = ["Tarvélez", "Olmiño", "Olmi?o", "Tarvélez\t", ""]
FREE_TEXTS = [
    'a "quoted" \\ text',
    "two\r\nlines\u2028😀",
    "",
    " ",
    "¿qué?",
    "nul\x00",
    "null",
    "x" * 3_000,
    "a,b",
]
PHONES = ["5500000001", "+52 5500000002", "+1-5500000003", "5500000004\n"]
BAD_PHONES = [
    "(55) 0000-0005",
    "550000001",
    "5500000001\r",
    "5500000001\n\n",
    "５５００000001",
    "",
]
EMAILS = [
    *(f"user{n}@example.test" for n in range(25)),
    "USER1@example.test",
    "user2@example.test\n",
]
BAD_EMAILS = [
    " user3@example.test\r",
    "a@b.1",
    "a_b@example.test",
    "É@example.test",
    "é@example.test",
    "",
    " ",
]
TAX_IDS = [*(f"ABCD9001{n:02}X01" for n in range(40)), "AÑ&900101X01"]
BAD_TAX_IDS = ["añ&-900101 x01", "abcd900101x01", "AB900101X01", "ßBC900101X01", ""]
STATES = ["Valdemira", "Río Zafiro", "R?o Zafiro", "VALDEMIRA"]
TOWNS = ["Villa Lumbre", "Villa Lumbre ", "Otra"]
CATALOG_DESCRIPTIONS = [
    "Caja golpeada",
    "Sonido personal",
    "sonido personal",
    "urgente",
    "",
]
MONEY_AMOUNTS = ["0", "7", "100", "100", "-3", "2147483647", "-2147483648"] * 3 + [
    "7.50",
    "2147483648",
    "9999999999999999.99",
]
DATES = "0001-01-01 1582-10-10 1900-01-01 2024-02-29 2024-11-14 2024-11-15 2024-12-14 2024-12-15 9999-12-31".split()

# JSON-encoded values: valid examples for each rule, then arbitrary values that may fail every rule.
NUMBERS = [
    "7",
    "7.00",
    "12.5",
    "0.005",
    "-2.675",
    "1e2",
    "2147483648",
    "12345678901234567890",
    "99.999",
    "7.001",
]
INSTANTS = [
    "2024-02-29T23:59:59Z",
    "2024-02-29T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "2024-03-10T02:30:00Z",
]
VALID_VALUES_BY_RULE = {
    rules.NUMBER: NUMBERS,
    rules.INT: ["7", "7.00", "100", "-0", "1E2", "2147483647", "-2147483648"],
    rules.ID: [*map(str, IDS), "7.00", "2e1", "9223372036854775807.0"],
    rules.percent: ["0", "100", "12.00"],
    rules.INSTANT: list(map(json.dumps, INSTANTS)),
    rules.OBJECT_ID: [json.dumps(digit * 24) for digit in "0123aAf"],
    rules.EMAIL: list(map(json.dumps, EMAILS)),
    rules.LOOSE_EMAIL: [
        *map(json.dumps, EMAILS),
        '"a@b.1"',
        '"\\u0075ser1@example.test"',
    ],
    rules.RFC: list(map(json.dumps, TAX_IDS)),
    rules.COMPANY: ['"Acme 2"', '"Acme\\t\\u000b2"'],
    rules.DAY: ['"2024-13-45"', '"2024-01-02"', '"2024-01-02\\n"', '"0000-00-00"'],
    rules.STOCK_STATUS: ['"vendido"', '"defectuoso"'],
    rules.phones: [
        json.dumps(PHONES[start:end]) for start, end in [(0, 1), (0, 3), (1, 3), (3, 4)]
    ],
}
TEXTS_BY_FIELD = {
    "estado": STATES,
    "municipio": TOWNS,
    "pais": ["México", "Mexico"],
    "telefono": PHONES + BAD_PHONES[:1],
    "correo": EMAILS + BAD_EMAILS,
    "rfc": TAX_IDS + BAD_TAX_IDS,
    "descripcion": CATALOG_DESCRIPTIONS,
}
ARBITRARY_JSON_VALUES = [
    *NUMBERS,
    *[
        "null",
        "true",
        '"7"',
        '""',
        "[]",
        "{}",
        "[null]",
        "[null, null]",
        "[1, 1.0]",
        '[1, "1"]',
        "[[]]",
        "[{}]",
    ],
    *[
        "101",
        "-1",
        "100.5",
        "100.0000000000000001",
        "9223372036854775808",
        "-2147483649",
        "1" + "0" * 45,
        "1e400",
    ],
    *map(
        json.dumps,
        [
            PHONES,
            PHONES[:1] * 2,
            BAD_PHONES[:2],
            *BAD_EMAILS,
            "a" * 23,
            "a" * 24 + "\n",
            "Vendido",
        ],
    ),
    *map(
        json.dumps,
        [
            "2023-02-29T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:00Z\n",
            "2024-1-1T0:0:0Z",
        ],
    ),
    *[
        "1e-400",
        "1.25E+3",
        "1.00000000000000001e0",
        "9.223372036854775808e18",
        "7." + "0" * 40 + "1",
    ],
    '{"id_direccion": 7.0}',
    '{"id_direccion": "7"}',
    '{"a": {"b": [[{"c": [1.5, null, {"d": {"e": [[[true]]]}}]}]]}, "a.b": [], "": 0}',
]
EXTRA_KEYS = [
    "extra",
    "Correo",
    "direcciones",
    "a.b",
    "ñ",
    "😀",
    "～",
    "it's",
    "[]",
    "",
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "[{}]",
    '"a"',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": {"b": 1, "\\u0062": 2}}',
]


def write_edge_case_tables(
    output_dir: Path, schemas: dict[str, pa.Schema], seed: int = 7
) -> None:
    """Write each source table as a directory of two Parquet files, with rows in random order."""
    rng = random.Random(seed)
    for name, rows in _TestDataBuilder(rng).tables().items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(schemas[name].names, row)) for row in rows], schemas[name]
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part_index, part in enumerate(
            [table[: len(rows) // 2], table[len(rows) // 2 :]]
        ):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{part_index}.parquet"
            )


class _TestDataBuilder:
    def __init__(self, rng: random.Random):
        self.chance = rng

    def tables(self):
        pick, foreign_key = self.pick, self.reference
        catalog_names = [
            "categorias",
            "tipos_devolucion",
            "margenes_ganancia",
            "descuentos",
            "tiempos_entrega",
        ]
        percentages = [
            Decimal(text) for text in ("0", "7", "12.5", "51", "100", "150.50", "-1")
        ]
        stock_statuses = ["vendido", "defectuoso", "defectuoso", "Vendido", "vendido "]
        return {
            "catalogos": [
                (
                    n,
                    catalog_names[n % 5],
                    pick(CATALOG_DESCRIPTIONS),
                    pick(percentages),
                    self.day(),
                    self.day(),
                )
                for n in IDS
            ],
            "clientes": [(n, *self.person()) for n in IDS],
            "direcciones": [
                (n, foreign_key(), *self.address()) for n in range(-3, 330)
            ],
            "autenticaciones": [
                (n, foreign_key(0.02), pick(["ana"], 0.2), pick(["made-up"], 0.2))
                for n in range(90)
            ],
            "proveedores": [(n, *self.person()) for n in IDS],
            "direcciones_proveedores": self.copied(
                [(n, foreign_key(), *self.address(0.03)) for n in range(-3, 100)]
            ),
            "productos": [
                (
                    n,
                    pick(NAMES),
                    pick(FREE_TEXTS),
                    self.money(),
                    pick([7, -1]),
                    pick(CATALOG_DESCRIPTIONS),
                    pick(stock_statuses),
                    pick(IDS),
                )
                for n in IDS
            ],
            "compras": [
                (n, self.day(), self.money(), foreign_key(0.85))
                for n in range(-3, 1_300)
            ],
            "pedidos": [
                (
                    n,
                    self.day(),
                    self.money(),
                    self.money(),
                    self.money(),
                    pick([1, 2, 3, 5]),
                    pick(IDS),
                    foreign_key(),
                )
                for n in sorted({*IDS, *range(1_400)})
            ],
            "devoluciones": [
                (n, self.day(), pick([0, -1, 2]), pick(IDS), foreign_key())
                for n in range(350)
            ],
            "resenas": self.copied(
                [
                    (n, self.day(), pick(FREE_TEXTS), foreign_key(), foreign_key())
                    for n in range(350)
                ]
            ),
            "llegadas": self.copied([self.arrival(n * 3) for n in range(-5, 2_400)]),
            "llegadas_sucursales": self.copied(
                [self.arrival(n * 2) for n in range(-20, 600)]
            ),
            "altas": [(n, *self.person()[:6], *self.address()[3:5]) for n in IDS],
        }

    def pick(self, values, null_rate=0.1):
        return None if self.chance.random() < null_rate else self.chance.choice(values)

    def reference(self, hot_key_rate=1 / 3):
        return 7 if self.chance.random() < hot_key_rate else self.pick([*IDS, 9_999])

    def day(self):
        return self.pick([datetime.date.fromisoformat(day) for day in DATES])

    def money(self):
        return self.pick([Decimal(amount) for amount in MONEY_AMOUNTS], 0.05)

    def person(self):
        name_parts = (
            [None] * 3
            if self.chance.random() < 0.08
            else [self.pick(NAMES), *map(self.pick, [SURNAMES] * 2)]
        )
        phone = self.pick(
            [f"55{self.chance.randrange(10**8):08}"] * 25 + PHONES + BAD_PHONES
        )
        tax_id = (
            "XAXX010101000"
            if self.chance.random() < 0.4
            else self.pick(TAX_IDS + BAD_TAX_IDS * 2)
        )
        return (
            *name_parts,
            phone,
            self.pick(EMAILS + BAD_EMAILS),
            tax_id,
            self.pick(["Acme 2", "Acmé", "", "A\v"], 0.5),
        )

    def address(self, null_rate=0.1):
        columns = (
            STATES,
            TOWNS,
            NAMES,
            FREE_TEXTS,
            ["01234", "1234", "1234\n", "１２３４"],
            FREE_TEXTS,
        )
        return [self.pick(values, null_rate) for values in columns]

    def copied(self, rows):
        """Return `rows` with duplicates added, including one row that makes up about a third of the result."""
        return (
            rows
            + self.chance.sample(rows, len(rows) // 10)
            + [rows[20]] * (len(rows) // 2)
        )

    def arrival(self, arrival_id):
        label = self.chance.choice(list(rules.SHAPES))
        text = self.value(
            rules.SHAPES[label], "", self.chance.choice([0, 0, 0, 0.05, 0.3])
        )
        if self.chance.random() < 0.06:
            text = self.chance.choice(
                [
                    *MALFORMED_DOCUMENTS,
                    text[:-1],
                    text + "]",
                    text + " x",
                    text + ",1",
                    f"\n {text}\t",
                ]
            )
        if self.chance.random() < 0.08:
            label = self.pick(
                [label.title(), label + " ", "", "unknown", "pedidos.v3"], 0.3
            )
        sent_at = datetime.datetime(2024, 12, 15) + datetime.timedelta(
            microseconds=self.chance.choice([-1, 0, -(10**12)])
        )
        return (
            arrival_id,
            self.pick(range(arrival_id // 900, arrival_id // 900 + 6), 0.2),
            label,
            self.pick([sent_at]),
            text,
        )

    def value(self, schema, field_name, error_rate):
        """Generate JSON text matching `schema`, corrupting each field or element with probability `error_rate`."""
        rng = self.chance
        if field_name and rng.random() < error_rate:
            return rng.choice(ARBITRARY_JSON_VALUES)
        if isinstance(schema, list):
            return (
                "["
                + ", ".join(
                    self.value(schema[0], field_name, error_rate)
                    for _ in range(rng.randrange(4))
                )
                + "]"
            )
        if schema is rules.TEXT:
            text = rng.choice(TEXTS_BY_FIELD.get(field_name, NAMES + FREE_TEXTS[:7]))
            return json.dumps(text, ensure_ascii=rng.random() < 0.5)
        if callable(schema):
            return rng.choice(VALID_VALUES_BY_RULE[schema])
        fields = {
            key: rng.choice(ARBITRARY_JSON_VALUES)
            for key in EXTRA_KEYS
            if rng.random() < 0.02
        }
        for key, field_schema in schema.items():
            if rng.random() >= (error_rate if key.endswith("!") else 0.2):
                fields[key.rstrip("!")] = self.value(
                    field_schema, key.rstrip("!"), error_rate
                )
        pairs = [
            f"{json.dumps(key)}: {field_json}" for key, field_json in fields.items()
        ]
        return (
            "{" + rng.choice([",", ",\n  "]).join(rng.sample(pairs, len(pairs))) + "}"
        )

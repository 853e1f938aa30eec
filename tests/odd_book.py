"""Generate a small insurance book with far more dirty data and key skew than a real one.

All names and malformed CSV lines are synthetic test data.
"""

import csv
import io
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from coverbook import schema

HOT_CUSTOMER = 7
HOT_POLICY = 101
HOT_CLAIM = 5_001
UNKNOWN_ID = 999_999

LONG_FILE_NAME = "cobrança_São_Paulo_" * 16
EDGE_CASE_TEXTS = [
    "",
    "  padded  ",
    'say "olá", please',
    '"',
    "back\\slash\\",
    'escaped \\" quote',
    "tab\tseparated",
    "#not a comment",
    "emoji 🚗🔥",
    "Saúde",
    "null",
    "long " * 900,
]
LINE_BREAK_TEXTS = [
    "two\nlines",
    "windows\r\nlines",
    "old\rmac",
    "\n",
    "ends in return\r",
]


class _BookGenerator:
    def __init__(self, seed, texts):
        self.random = random.Random(seed)
        self.texts = texts

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def label(self, labels):
        label = self.random.choice([labels[0], *labels])
        if self.random.random() < 0.08:
            decomposed = unicodedata.normalize("NFD", label)
            label = self.random.choice(
                [label.upper(), f" {label} ", decomposed, "", "?"]
            )
        return self.maybe(label)

    def money(self, base_amount):
        cents = self.random.choice(
            [
                base_amount * 100,
                base_amount * 100,
                self.random.randrange(base_amount * 300),
            ]
        )
        factor = self.random.choices([1, 0, -1, 100], [40, 1, 2, 1])[0]
        return self.maybe(Decimal(cents * factor) / 100)

    def day(self):
        edge_dates = [
            date(2020, 2, 29),
            date(2018, 11, 4),
            date(2024, 2, 1),
            date(2023, 12, 31),
        ]
        if self.random.random() < 0.08:
            return self.maybe(self.random.choice(edge_dates))
        return self.maybe(date(2018, 10, 1) + timedelta(self.random.randrange(2020)))

    def parent(self, hot_key, parent_ids):
        candidates = [hot_key, self.random.choice(parent_ids), UNKNOWN_ID]
        return self.maybe(self.random.choices(candidates, [8, 15, 1])[0])

    def resent(self, rows):
        """Duplicate a sample of rows, repeat one enough to create a hot key, and shuffle."""
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[3]] * (len(rows) // 4)
        )
        self.random.shuffle(rows)
        return rows

    def name(self):
        if self.random.random() < 0.25:
            return self.maybe(self.random.choice(self.texts))
        name = self.random.choice(
            ["João da Conceição", "Zorbex & Filhos, Ltda.", "Ana Lima"]
        )
        for _ in range(self.random.randrange(3)):
            pos = self.random.randrange(len(name) + 1)
            typo = self.random.choice(["", "x", "É", "7"])
            name = name[:pos] + typo + name[pos + self.random.randrange(2) :]
        return name

    def customer(self, customer_id):
        return {
            "cliente_id": customer_id,
            "nome": self.name(),
            "estado": self.label(schema.STATES[:3]),
            "segmento": self.label(schema.SEGMENTS),
            "data_cadastro": self.day(),
            "score_risco": self.maybe(self.random.choice([10, 10, 10, *range(-1, 11)])),
        }

    def policy(self, policy_id, customer_ids, previous=None):
        start = self.day()
        customer_id = self.parent(HOT_CUSTOMER, customer_ids)
        line = self.label(schema.LINES[2:])
        if previous and previous["data_fim"] and self.random.random() < 0.6:
            start = previous["data_fim"] + timedelta(
                self.random.choice([-1, 0, 0, 5, 30, 31])
            )
            customer_id = previous["cliente_id"]
            line = previous["ramo"]
        term = timedelta(self.random.choice([365, 365, 365, 366, 30, 0, -10]))
        return {
            "apolice_id": policy_id,
            "cliente_id": customer_id,
            "ramo": line,
            "premio_anual": self.money(1_200),
            "importancia_segurada": self.money(90_000),
            "data_inicio": start,
            "status": self.label(schema.POLICY_STATUSES),
            "data_fim": self.maybe(start + term) if start else self.day(),
        }

    def claim(self, claim_id, policy_ids, previous=None):
        claimed_amount = self.money(5_000)
        status = self.label(schema.CLAIM_STATUSES)
        paid_amount = claimed_amount if status == schema.PAID else 0
        has_invalid_cause = self.random.random() < 0.05
        claim = {
            "sinistro_id": claim_id,
            "apolice_id": self.parent(HOT_POLICY, policy_ids),
            "causa": (
                self.random.choice(self.texts)
                if has_invalid_cause
                else self.label(schema.CAUSES[:2])
            ),
            "valor_reclamado": claimed_amount,
            "data_ocorrencia": self.day(),
            "status": status,
            "dias_resolucao": self.maybe(
                self.random.choice([-3, 0, 9, 9, 45, 200, 700, 10**12])
            ),
            "valor_pago": (
                paid_amount if self.random.random() < 0.7 else self.money(3_000)
            ),
        }
        if previous and previous["data_ocorrencia"] and self.random.random() < 0.3:
            loss_date = previous["data_ocorrencia"] + timedelta(
                self.random.choice([0, 7, 8, 30, 31])
            )
            copied_fields = {
                name: previous[name]
                for name in ("apolice_id", "causa", "valor_reclamado")
            }
            claim |= copied_fields | {"data_ocorrencia": loss_date}
        return claim

    def payment(self, payment_id, policy_ids):
        policy_id = self.parent(HOT_POLICY, policy_ids)
        due_date = self.day()
        if policy_id == HOT_POLICY and self.random.random() < 0.6:
            due_date = date(2023, 9, 1)
        return {
            "pagamento_id": payment_id,
            "apolice_id": policy_id,
            "valor": self.money(200),
            "data_vencimento": due_date,
            "status": self.label([*schema.PAYMENT_STATUSES, schema.DEFAULTED]),
        }

    def change(self, change_id):
        changed_at = datetime(2024, 2, 1) + timedelta(
            days=self.random.randrange(0, 180, 4), hours=23
        )
        delay = timedelta(
            hours=self.random.choice([0, 0, 1, 24, 25, 900]), microseconds=change_id % 2
        )
        return {
            "movimento_id": change_id,
            "alterado_em": changed_at,
            "recebido_em": changed_at + delay,
        }

    def in_sequence(self, make_row, keys, parent_ids):
        rows = []
        for key in keys:
            rows.append(make_row(key, parent_ids, rows[-1] if rows else None))
        return rows

    def core_tables(self):
        customer_ids = [-(2**63), 2**63 - 1, *range(120)]
        policy_ids = list(range(100, 400))
        claims = self.in_sequence(self.claim, range(5_000, 5_500), policy_ids)
        return {
            schema.CUSTOMERS: [self.customer(key) for key in customer_ids],
            schema.POLICIES: self.resent(
                self.in_sequence(self.policy, policy_ids, customer_ids)
            ),
            schema.CLAIMS: self.resent(claims),
            schema.PAYMENTS: self.resent(
                [self.payment(k, policy_ids) for k in range(4_500, 6_000)]
            ),
        }

    def policy_change(self, change_id):
        policy_id = self.parent(HOT_POLICY, range(380, 420)) or HOT_POLICY
        operation = self.random.choice("IUUUDd")
        values = self.policy(policy_id, range(3)) | {"ramo": self.maybe("Vida")}
        if operation == "D" and self.random.random() < 0.8:
            values = {"apolice_id": policy_id}
        return self.change(change_id) | {"operacao": operation} | values

    def claim_change(self, change_id):
        claim_id = self.parent(HOT_CLAIM, range(5_470, 5_530)) or HOT_CLAIM
        return self.change(change_id) | self.claim(claim_id, range(100, 400))

    def inquiry(self, inquiry_id):
        return {
            "investigacao_id": inquiry_id,
            "sinistro_id": self.parent(HOT_CLAIM, range(5_000, 5_500)),
            "resultado": self.label([schema.FRAUD, "Sem indícios", "Inconclusiva"]),
        }

    def csv_line(self, values, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    def corrupted(self, line, header):
        rest = line.partition(",")[2]
        return self.random.choice(
            [
                *(
                    "",
                    " ",
                    header,
                    line + ",",
                    line + '"',
                    '"' + line,
                    "," + rest,
                    rest,
                ),
                *(
                    f'"1"x,{rest}',
                    f" 1,{rest}",
                    f"+1,{rest}",
                    f"{10**18},{rest}",
                    f"１,{rest}",
                ),
                line.replace(".", ",", 1),
                line.replace("-0", "-", 1),
                line.replace("2020-02-29", "2021-02-29") + "\r",
                line.replace(",", ",N/D", 1),
                f"{line}\r\n{line} %0A",
            ]
        )

    def csv_lines(self):
        lines = []
        for table, rows in self.core_tables().items():
            file_names = [
                f"{table} 1+1=2%.csv",
                "_compartilhado/é:1.csv",
                "0017",
                "",
                LONG_FILE_NAME,
            ]
            for index, file_name in enumerate(file_names):
                quoting = csv.QUOTE_ALL if index == 1 else csv.QUOTE_MINIMAL
                header = self.csv_line(schema.SCHEMAS[table].names, quoting)
                data_lines = [
                    self.csv_line(row.values(), quoting)
                    for row in rows[index :: len(file_names)]
                ]
                if index:
                    data_lines += [
                        self.corrupted(text, header) for text in data_lines[:25]
                    ]
                # The third file is missing line 1, so its header is treated as a malformed record.
                numbered_lines = enumerate(
                    [header, *data_lines], 2 if index == 2 else 1
                )
                lines += [
                    (table, file_name, line_number, text)
                    for line_number, text in numbered_lines
                ]
        lines += [
            ("outra", "other.csv", 1, 'a,"",c'),
            ("outra", "other.csv", 2, "1,1.5,"),
        ]
        lines += [
            ("outra", "broken.csv", 1, '"a,b'),
            (schema.CLAIMS, "blank.csv", 1, ""),
        ]
        self.random.shuffle(lines)
        columns = schema.SCHEMAS[schema.CSV_LINES].names
        return [dict(zip(columns, (key, *line))) for key, line in enumerate(lines)]


def generate_edge_case_tables(seed):
    """Generate every table in the book as a list of row dicts, keyed by table name."""
    generator = _BookGenerator(seed, EDGE_CASE_TEXTS + LINE_BREAK_TEXTS)
    return generator.core_tables() | {
        schema.POLICY_CHANGES: generator.resent(
            [generator.policy_change(key) for key in range(300)]
        ),
        schema.CLAIM_CHANGES: generator.resent(
            [generator.claim_change(key) for key in range(300)]
        ),
        schema.INQUIRIES: generator.resent(
            [generator.inquiry(key) for key in range(200)]
        ),
        schema.CSV_LINES: _BookGenerator(seed + 1, EDGE_CASE_TEXTS).csv_lines(),
    }

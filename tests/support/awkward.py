"""Generate a small dataset of edge cases allowed by the source table schemas.

All data is synthetic, including the names, tax IDs and deliberately malformed lines.
Values are drawn from low-cardinality pools, so ties, duplicate keys and cycles are common. Each
table is skewed, with one hot key holding about a third of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from carespine.sources.layouts import REGISTRY_HEADERS

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)

NPIS = [f"{i * 37:010d}" for i in range(1, 260)]
CCNS = [f"{i:06d}" for i in range(85)] + ["1", "12", "123", "1234", "12345", ""]
ENROLLMENT_IDS = {prefix: [f"{prefix}{i}" for i in range(70)] for prefix in "IO"}
ZIPS = [
    "004170001",
    "00417",
    "10001-2222",
    " 10001 ",
    "1-0-0-02",
    "20002",
    "123",
    "",
    None,
]
STATES = ["NY", "NY", "TX", "ny", " NY", "Île/" * 80, "", None]
CITIES = ["ALDER", "alder ", "BIRCH", "ÉLAN", "", None]
STREETS = ["1 Main St", "1 MAIN ST.", "2 Oak Ave, #4", "2 OAK AVE 4", "...", "", None]
TAXONOMY_CODES = [
    "282N00000X",
    "207Q00000X",
    "207R00000X",
    "A",
    "B",
    "C",
    " ",
    "",
    None,
]
BRANDS = ["ALDERWICK", "ALDERWOOD", "BIRCHMERE", "CEDAR 12", "CEDAR 13", "ELM"]
FACILITY_TYPES = [
    "MEMORIAL HOSPITAL",
    "HOSPITAL MEMORIAL",
    "RURAL CLINIC",
    "HOME HEALTH CARE",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "The Group, Inc.",
    "A",
    ' "Quoted"; back\\slash\t',
    "Two\nlines, one\r\nname\r",
    "#Clínica Ñ 診𠮷",
    "ALDERWICK " + "D/B/A BIRCHMERE CLINIC " * 6,
    "ALDERWOOD " + "D/B/A BIRCHMERE CLINIC " * 6,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "npi_registry": generator.rows(generator.provider, 620),
        "registry_updates": generator.rows(generator.update, 260),
        "registry_lines": generator.lines(),
        "enrollments": generator.rows(generator.enrollment, 260),
        "reassignments": generator.rows(generator.reassignment, 420),
        "facilities": generator.rows(generator.facility, 170),
        "inpatient_services": generator.rows(generator.service, 300),
        "nonprofit_filings": generator.rows(generator.filing, 90),
        "payer_claims": generator.rows(generator.claim, 500),
        "link_reviews": [generator.label(index) for index in range(300)],
    }


class _EdgeCaseGenerator(random.Random):
    def rows(self, row_factory, count):
        rows = [row_factory(index) for index in range(count)]
        return rows + self.choices(rows, k=count // 10)

    def hot(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def any_npi(self):
        return self.hot(
            NPIS[:150] + ["9999999999", "12345", "000000007４", "", None] * 3
        )

    def instant(self):
        return BASE_TIMESTAMP + timedelta(
            hours=12 * self.randrange(60), microseconds=self.hot([0, 0, 1])
        )

    def name(self):
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_NAMES)
        chars = list(f"{self.hot(BRANDS)} {self.choice(FACILITY_TYPES)}")
        for _ in range(self.choice([0, 0, 0, 1, 2, 4])):
            chars[self.randrange(len(chars))] = self.choice(["", "E", "XY"])
        return self.choice([str.upper, str.title])("".join(chars)) + self.choice(
            ["", ", LLC"]
        )

    def provider(self, _index):
        row = {
            "npi": self.hot(NPIS[:240]),
            "entity_type": self.choice(["1"] * 5 + ["2"] * 14 + ["3", "", None]),
            "replacement_npi": self.choice([self.any_npi(), self.choice(NPIS), None]),
            "ein": self.choice(["<UNAVAIL>", " n/a ", "\tNA", "000000001", "", None]),
            "org_name": self.name(),
            "first_name": self.choice(["Ada", "ADA ", "Bo\t", "Zoë", "", None]),
            "last_name": self.choice(["Ash", "ash", "", None]),
            "addr1": self.hot(STREETS),
            "city": self.choice(CITIES),
            "state": self.choice(STATES),
            "zip": self.hot(ZIPS),
            "is_sole_prop": self.choice(["Y", "N", "", None]),
            "is_subpart": self.choice(["Y", "Y", "Y", "N", "y", None]),
            "parent_lbn": self.name(),
        }
        for slot in self.sample([1, 1, 1, 2, 2, 3, 15], self.randrange(5)):
            row[f"taxonomy_code_{slot}"] = self.hot(TAXONOMY_CODES)
            row[f"taxonomy_switch_{slot}"] = self.choice(["Y", "Y", "N", "y", None])
        return row

    def update(self, index):
        updated_at = self.instant()
        return self.provider(index) | {
            "npi": self.hot(NPIS[:1] + NPIS[120:]),
            "update_id": index * 7919 % 1009,
            "updated_at": updated_at,
            "received_at": updated_at
            + timedelta(hours=self.choice([1, 192, 193, 900])),
        }

    def enrollment(self, _index):
        return {
            "npi": self.any_npi(),
            "pecos_asct_cntl_id": self.hot([f"P{i}" for i in range(60)] + ["", None]),
            "enrlmt_id": self.choice(
                [*ENROLLMENT_IDS["I"], *ENROLLMENT_IDS["O"], "X1", "", None]
            ),
            "state_cd": self.choice(STATES),
            "org_name": self.name(),
            "first_name": self.choice(["Ada", " Bo", "", None]),
            "last_name": self.choice(["Ash ", "", None]),
        }

    def reassignment(self, _index):
        edge_case_ids = ["I1", "O1", "i2", " O2", "I999", "", None]
        return {
            "reasgn_bnft_enrlmt_id": self.hot(ENROLLMENT_IDS["I"] + edge_case_ids),
            "rcv_bnft_enrlmt_id": self.hot(ENROLLMENT_IDS["O"] + edge_case_ids),
        }

    def facility(self, _index):
        return {
            "prvdr_num": self.hot(CCNS),
            "fac_name": self.name(),
            "st_adr": self.choice(STREETS),
            "city_name": self.choice(CITIES),
            "state_cd": self.choice(STATES),
            "zip_cd": self.hot([*ZIPS, "99999"]),
            "prvdr_ctgry_cd": self.hot(["01", "01", "02", "", None]),
        }

    def service(self, index):
        return {
            "ccn": CCNS[0] if index % 3 == 0 else CCNS[index % 50],
            "data_year": 2022 + index % 2,
            "drg_code": f"{index if index % 3 == 0 or index % 50 == 0 else index // 50:03d}",
            "discharges": self.choice([11, 11, 40, 2_000_000_000, None]),
            "avg_payment": self.choice(
                [Decimal("1234.56"), Decimal("9999999999.99"), None]
            ),
        }

    def filing(self, _index):
        return {
            "ein": f"{self.hot(range(20)):09d}",
            "tax_year": self.choice([2022, 2023]),
            "filer_name": self.name(),
            "zip": self.hot(ZIPS),
        }

    def claim(self, index):
        service_date = date(2025, 12, 30) + timedelta(self.randrange(35))
        return {
            "claim_id": index,
            "received_at": BASE_TIMESTAMP + timedelta(self.randrange(3)),
            "service_date": self.choice([service_date] * 9 + [None]),
            "billing_npi": self.any_npi(),
            "billing_tin": self.choice(
                ["00-0000001", " 000000002", "000000003", "1", "N/A", None]
            ),
            "rendering_npi": self.any_npi(),
            "attending_npi": self.choice([None, self.any_npi()]),
            "paid_amount": self.choice([Decimal("10.01"), Decimal("-3.50"), None]),
        }

    def label(self, index):
        return {
            "review_id": index,
            "ccn": self.hot([*CCNS, "999999"]),
            "npi": self.hot(NPIS),
            "is_match": self.random() < 0.4,
            "reviewed_at": BASE_TIMESTAMP + timedelta(self.choice([10, 272, 273, 300])),
        }

    def lines(self):
        columns = [column for column in REGISTRY_HEADERS if column != "taxonomy_code_1"]
        files = {
            "plain.csv": self.csv_lines(columns, 90, csv.QUOTE_MINIMAL),
            "shuffled.csv": self.csv_lines([*self.sample(columns[1:], 30), "npi"], 60),
            "repeated.csv": self.csv_lines(
                ["npi", "org_name", "Extra", "", "Extra", "npi"], 30
            ),
            "no_npi.csv": self.csv_lines(["entity_type", "npi "], 5),
            "bad_header.csv": ['"NPI', "0000000037"],
            "header_only.csv": ["NPI"],
        }
        return [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ] + [{"file_name": "no_header.csv", "line_no": 2, "line_text": "0000000037"}]

    def csv_lines(self, columns, count, quoting=csv.QUOTE_ALL):
        def format_line(fields):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n")

        def maybe_corrupt(line):
            return self.choice(
                [line] * 12 + ["", line[:17], line + ",x", line + '"', line + "\n"]
            )

        records = [
            format_line(map(self.provider(0).get, columns)) for _ in range(count)
        ]
        return [
            format_line(REGISTRY_HEADERS.get(name, name) for name in columns),
            *map(maybe_corrupt, records),
        ]

"""Generate a small edge-case dataset with nulls, ties, duplicates, hot keys and malformed text.

All names and values are synthetic, and the text is intentionally corrupted.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.sources.schemas import SALES_HEADERS, SCHEMAS
from forecourt.sources.tables import table_path

NAN = float("nan")
BRANDS = ["Alda", "Bröm", "QVM", "Zed Works"]
MODELS = ["o'rell", "4zo", "VXQ450", "GTQ", "Élan-é", "i20"]
FUELS = ["Petrol", "Diesel", "CNG", "Electric", "Steam"]
REGIONS = ["North", "South", "East", "All Regions"]
DEALERS = ["Giant Fleet"] * 5 + [
    'Quote "Us", Ltd',
    "Ägir",
    "ægir",
    "Zoo",
    "\U0001f697 Cars",
    "Ｚed",
    "a.b`c",
    "Tie",
]
DATE_TEXTS = [
    "2025-04-09",
    " 2025-04-09 ",
    "09-04-2025",
    "09/04/2025",
    "23/04/2025",
    "04/23/2025",
    "05-05-2025",
    "29-02-2024",
    "29-02-2025",
    "02-30-2025",
    "2025-13-01",
    "00/00/0000",
    "09-04/2025",
    "9-4-2025",
    "2025-4-9",
    "31-12-2025",
    "2025-06-17",
    "13-13-2025",
    "2025-04-09 10:00:00",
    "pending",
    "",
    "nan",
]
TIME_TEXTS = [
    "2025-04-09 23:59:59",
    "09-04-2025 00:00:01",
    "2025-04-09 24:00:00",
    "2025-04-09 10:60:00",
    "2025-04-09 10:00:60",
    "2025-02-30 10:00:00",
    "2025-04-09",
    "2025-04-09 10:00",
    "2025-04-09T10:00:00",
    "2025-03-09 02:30:00",
    "never",
]
REMARKS = [
    'line one\nline "two", with a comma',
    "carriage\r\nreturn and a lone\rone",
    "  padded remark, quite a long one\t",
    "जाँच बाकी है",
    "back\\slash at the very end of it\\",
    "#not a comment",
    "long " * 3000,
    "",
    " ",
    "nan",
]


def write_table(data_dir, name: str, rows: list) -> None:
    """Write row tuples to Parquet as the standard table ``name``."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_path(data_dir, name))


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.08 else self.choice(values)

    def typed(self, values):
        value = self.maybe(values)
        if value is None or self.random() < 0.55:
            return value
        padded = [f"  {value} ", f"{value}\xa0", f"\t{value}\N{EM SPACE}"]
        return self.choice([value.upper(), value.lower(), *padded, " ", "nan"])

    def offer(self):
        categories = [
            self.maybe(values) for values in (BRANDS, MODELS, FUELS, REGIONS, DEALERS)
        ]
        amounts = (
            self.maybe([-1, 0, *range(1, 9)]),
            self.maybe([0, 150, 250, 1001, 5000]),
            self.maybe([0, 5, 7, 100]),
        )
        return (*categories, *amounts)

    def sale(self, sale_id):
        months = [
            (year, month) for year in (2023, 2024, 2026) for month in (1, 2, 5, 12)
        ]
        sale_date = self.maybe(
            [date(year, month, self.randint(1, 28)) for year, month in months]
        )
        return (
            sale_id,
            sale_date,
            *self.offer(),
            self.maybe([-500, 0, 500, 500, 1000, 7300, 20_000]),
        )

    def typed_sale(self, sale_id):
        categories = [
            self.typed(values) for values in (BRANDS, MODELS, FUELS, REGIONS, DEALERS)
        ]
        prices = [NAN, 0.0, -0.0, 0.5, 1.5, 2.5, 999.0]
        discounts = [NAN, -5.0, 0.0, -0.0, 7.0]
        numeric_choices = [[-1, 0, 1, 2, 3, 8], prices, discounts, [0, 1, 3, 999]]
        return (
            sale_id,
            self.maybe(DATE_TEXTS),
            *categories,
            *map(self.maybe, numeric_choices),
        )

    def retyped(self, row):
        return (
            row[0],
            row[1],
            *[
                value and self.choice([value.lower(), f" {value}"])
                for value in row[2:7]
            ],
            *row[7:],
        )

    def with_repeats(self, rows):
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 3),
        ]
        self.shuffle(rows)
        return rows

    def csv_lines(self, headers, row_count):
        def format_line(fields):
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            return buffer.getvalue()

        lines = [self.choice(["", "\N{BYTE ORDER MARK}"]) + format_line(headers)]
        for _ in range(row_count):
            values = self.typed_sale(self.maybe(["U1", "u1 ", "U2", "U3"]))
            sale = dict(zip(SALES_HEADERS.values(), values, strict=True))
            valid_line = format_line(
                [
                    self.choice([sale.get(header)] * 30 + ["NA", "#N/A", "1e3", " 5"])
                    for header in headers
                ]
            )
            lines.append(
                self.choice(
                    [valid_line] * 14
                    + [
                        "",
                        valid_line + ",",
                        valid_line + '"',
                        valid_line[:9],
                        lines[0],
                        lines[-1],
                    ]
                )
            )
        return lines


def write_edge_case_tables(data_dir) -> None:
    """Write edge-case data for every standard table to ``data_dir``."""
    generator = _EdgeCaseGenerator(7)
    sales = [generator.sale(f"S{i}") for i in range(500)]
    sales += [
        (
            "lone",
            date(2022, 11, 5),
            "Solo",
            None,
            "CNG",
            "West",
            "One Sale",
            None,
            None,
            None,
            None,
        ),
        (
            "fuelless",
            date(2023, 1, 5),
            None,
            None,
            None,
            "West",
            "No Fuel",
            1,
            100,
            0,
            100,
        ),
        (
            "tie-1",
            date(2023, 1, 5),
            "Tb",
            "Mb",
            "Petrol",
            "Far",
            "Even",
            1,
            100,
            5,
            100,
        ),
        (
            "tie-2",
            date(2023, 3, 5),
            "Ta",
            "Ma",
            "Diesel",
            "Far",
            "Even",
            1,
            100,
            5,
            100,
        ),
        (
            "moves",
            date(2021, 7, 1),
            "Alda",
            "i20",
            "CNG",
            "North",
            None,
            1,
            100,
            0,
            100,
        ),
    ]
    write_table(data_dir, "vehicle_sales", generator.with_repeats(sales))

    raw_sales = [
        generator.typed_sale(generator.choice([f"R{i}", f"r{i // 2} ", "HOT"]))
        for i in range(300)
    ]
    write_table(
        data_dir,
        "vehicle_sales_raw",
        generator.with_repeats([*raw_sales, *map(generator.retyped, raw_sales[:60])]),
    )

    start_time = datetime(2026, 1, 10, 23, 30)
    feed_sales = [
        generator.sale(generator.choice([f"S{i // 2}", f"N{i // 2}", "HOT"]))
        for i in range(120)
    ]
    feed_sales += [sales[300], ("moves", date(2026, 1, 3), *sales[-1][2:])]
    timestamps = [start_time + timedelta(hours=hours) for hours in (0, 1, 50)]
    messages = [
        (i, generator.choice(timestamps), *sale) for i, sale in enumerate(feed_sales)
    ]
    write_table(data_dir, "sale_feed", generator.with_repeats(messages))

    quotes = [(i, start_time, *generator.offer()) for i in range(60)]
    write_table(
        data_dir,
        "sale_quotes",
        [*quotes, (60, start_time, "New", "New", "New", "New", "New", 2, 300, 1)],
    )

    stock = [
        (
            generator.choice([f"vk-{i}x", f" VK-{i // 2}X"]),
            generator.maybe(DATE_TEXTS),
            generator.maybe(TIME_TEXTS),
            *map(generator.typed, (DEALERS, MODELS, ["RED", "moss green"])),
            None,
            *map(
                generator.maybe,
                (
                    [-2, 0, 1, 5],
                    [NAN, 0.0, 0.5, 2.5, 12345678.25],
                    [NAN, 1.0, 1e-7, 3e22],
                    REMARKS,
                ),
            ),
        )
        for i in range(120)
    ]
    write_table(data_dir, "dealer_stock_raw", generator.with_repeats(stock))

    headers = list(SALES_HEADERS.values())
    header_variants = [
        headers,
        headers[::-1],
        headers[:9] + headers[10:],
        [*headers, "Last Update", "Brand"],
    ]
    files = [
        generator.csv_lines(variant, row_count)
        for variant, row_count in zip(header_variants, (150, 40, 30, 30), strict=True)
    ]
    files += [
        files[1],
        [files[1][0], *files[1][:0:-1]],
        files[1],
        generator.csv_lines(headers, 0),
        ["Sale ID", "U9"],
    ]
    lines = [
        (10 * file_index, file_index + (1 + file_index % 2) * line_index, line)
        for file_index, file_lines in enumerate(files)
        for line_index, line in enumerate(file_lines)
    ]
    write_table(data_dir, "export_lines", generator.sample(lines, len(lines)))

    channels = [
        (dealer, region)
        for dealer in sorted({*DEALERS, "No Sales"})
        for region in REGIONS[:3]
    ]
    groups = [
        (*channel, generator.maybe(["amber", "indigo", "slate"]))
        for channel in channels
    ]
    write_table(data_dir, "channel_groups", [*groups, ("One Sale", "West", "alone")])

    rules = [
        ("vehicle_sales_raw", "units_sold", "positive"),
        ("vehicle_sales_raw", "discount_pct", "non_negative"),
        ("vehicle_sales_raw", "revenue", "Positive"),
        ("vehicle_sales_raw", "brand", "positive"),
        ("vehicle_sales_raw", "Unit_Price", "positive"),
        ("vehicle_sales", "discount_pct", "non_negative"),
        ("dealer_stock_raw", "unit_cost", "positive"),
        ("dealer_stock_raw", "units_on_hand", "non_negative"),
        ("elsewhere", "units_sold", "positive"),
    ]
    write_table(data_dir, "validity_rules", rules)

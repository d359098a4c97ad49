"""Generate a small test warehouse made up mostly of edge cases.

All rows are synthetic, including the malformed WKT. Points lie on a coarse lattice aligned with
the boundaries of the join grids and of a map window, so geometries frequently share vertices and
edges, end on each other's edges and run along cell boundaries. Labels have low cardinality and
one hot key, and every nullable column contains some nulls.
"""

from datetime import datetime, timedelta
from random import Random

Ring = list[tuple[float, float]]

# A corner of the zone grid, and the lattice step in metres.
ORIGIN = (851_968, 704_512)
LATTICE_STEP_M = 128

INVALID_WKT = [
    None,
    "",
    "POLYGON EMPTY",
    "POINT (851968 704512)",
    "POLYGON ((851968 704512, 852968 704512, 852968 705512))",
    "POLYGON ((851968 704512, 852968 704512, 852968 705512, 851968 705512))",
    "LINESTRING (851968 704512)",
    "LINESTRING (851968 704512, 852968 70",
    "LINESTRING Z (851968 704512 1, 852968 704512 2)",
    "LINESTRING (851968 704512, 1e999 704512)",
    "LINESTRING (851968 704512, NaN 704512)",
]
YEAR_BOUNDARY_TIMES = [
    datetime(2024, 8, 31),
    datetime(2024, 8, 31, 23, 59, 59, 999_999),
    datetime(2024, 9, 1),
    datetime(2025, 8, 31),
    datetime(2025, 8, 31, 0, 0, 0, 1),
    datetime(2025, 3, 4, 2, 30, 0, 500_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 250_000),
    datetime(2025, 3, 9, 2, 30, 0, 500_001),
]
ACCOUNTS = [
    "jlee",
    "jlee",
    "jlee",
    "mroy",
    "mroy",
    "DataFix_desk",
    "DATAFIX",
    "svc_datafix_07",
    "",
    None,
]
AREA_IDS = [
    "7",
    "12.7",
    "007",
    " 21 ",
    "0",
    "NaN",
    "SA-9",
    None,
    "-3.9",
    "1e2",
    "9007199254740993",
    "1e30",
    "5d",
    "10",
]


def rectangle(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def diamond(x: float, y: float, reach: float) -> Ring:
    return [
        (x - reach, y),
        (x, y - reach),
        (x + reach, y),
        (x, y + reach),
        (x - reach, y),
    ]


def _format_coordinates(ring: Ring) -> str:
    return (
        "("
        + ", ".join(
            f"{round(ORIGIN[0] + x * LATTICE_STEP_M, 2)} {round(ORIGIN[1] + y * LATTICE_STEP_M, 2)}"
            for x, y in ring
        )
        + ")"
    )


def polygon_wkt(*polygons: list[Ring]) -> str:
    """Return WKT for polygons in lattice coordinates, each given as an exterior ring followed by its holes."""
    parts = [
        "(" + ", ".join(map(_format_coordinates, polygon)) + ")" for polygon in polygons
    ]
    return (
        f"POLYGON {parts[0]}"
        if len(polygons) == 1
        else f"MULTIPOLYGON ({', '.join(parts)})"
    )


def line_wkt(*lines: Ring) -> str:
    return (
        f"LINESTRING {_format_coordinates(lines[0])}"
        if len(lines) == 1
        else f"MULTILINESTRING ({', '.join(map(_format_coordinates, lines))})"
    )


class RandomDataGenerator(Random):
    """Generate random column values and lattice-aligned geometries."""

    def place(self) -> tuple[int, int]:
        spread = self.choice([6, 14, 14, 40, 300])
        return self.randint(-spread, spread), self.randint(-spread, spread)

    def time(self) -> datetime | None:
        day = datetime(2025, 8, 20) - timedelta(
            days=self.randint(0, self.choice([300, 300, 700, 3000]))
        )
        return self.choice(
            [
                None,
                self.choice(YEAR_BOUNDARY_TIMES),
                self.choice(YEAR_BOUNDARY_TIMES),
                day,
                day,
                day,
                day + timedelta(seconds=4000.5),
            ]
        )

    def _rewritten(self, ring: Ring) -> Ring:
        start = self.randrange(len(ring) - 1)
        points = (ring[start:-1] + ring[: start + 1])[:: self.choice([1, -1])]
        return points[:2] + points[1:] if self.random() < 0.15 else points

    def _respelled(self, wkt: str) -> str | None:
        padded_wkt = f"\t{wkt.replace(',', ' ,  ').replace('(', '( ')}\n"
        return self.choices(
            [wkt, wkt.lower().replace(", ", ","), padded_wkt, self.choice(INVALID_WKT)],
            [16, 1, 1, 1],
        )[0]

    def valid_polygon(self, size: int = 4) -> list[list[Ring]]:
        (x, y), w, h = self.place(), self.randint(1, size), self.randint(1, size)
        polygons = self.choice(
            [
                [[rectangle(x, y, x + w, y + h)]],
                [[diamond(x, y, w)]],
                [[[(x, y), (x + 2 * w, y + h), (x + w, y + 3 * h), (x, y)]]],
                [
                    [
                        [
                            (x, y),
                            (x + 2 * w, y),
                            (x + 2 * w, y + h),
                            (x + w, y + h),
                            (x + w, y + 2 * h),
                            (x, y + 2 * h),
                            (x, y),
                        ]
                    ]
                ],
                [
                    [
                        rectangle(x - w - 1, y - h - 1, x + w + 1, y + h + 1),
                        rectangle(x - w, y - h, x + w, y + h),
                    ]
                ],
                [[rectangle(x - w, y - w - 1, x + w + 1, y + w + 1), diamond(x, y, w)]],
                [
                    [rectangle(x, y, x + w, y + h)],
                    [diamond(x - 2 * w - self.choice([0, 150]), y, w)],
                ],
                [[rectangle(x, y, x + w, y + h)], [rectangle(x - h, y - w, x, y)]],
                [[rectangle(x - 0.003, y - 0.004, x + w + 0.002, y + h + 0.005)]],
            ]
        )
        return [[self._rewritten(ring) for ring in polygon] for polygon in polygons]

    def tangled_polygon(self) -> list[list[Ring]]:
        x, y = self.place()
        rings = [
            [
                (x + self.randint(0, 4), y + self.randint(0, 4))
                for _ in range(self.randint(3, 7))
            ]
            for _ in range(self.randint(1, 2))
        ]
        closed_rings = [ring + ring[:1] for ring in rings]
        return self.choice(
            [
                [closed_rings],
                [[ring] for ring in closed_rings],
                [[closed_rings[0]], [closed_rings[0]]],
            ]
        )

    def line(self) -> list[Ring]:
        lines = []
        for _ in range(self.choice([1, 1, 1, 2])):
            points = [self.place()]
            for _ in range(self.randint(1, 5)):
                step = self.choice([0, 1, 1, 2, 3, 8])
                points.append(
                    tuple(
                        coordinate + step * self.randint(-1, 1)
                        for coordinate in points[-1]
                    )
                )
            lines.append(points)
        return lines

    def ids(self, prefix: str) -> tuple[str | None, str | None]:
        """Return a file id and a permit or section id. The last two edge cases concatenate to the same label."""
        typical_ids = f"{prefix}{self.randint(1, 14)}", self.choice(["1", "2", "A"])
        edge_case_ids = self.choice(
            [
                (None, "1"),
                (f"{prefix}2", None),
                (f"{prefix}2", ""),
                (None, None),
                (f"{prefix}3 B", "1"),
                (f"{prefix}3", "B 1"),
            ]
        )
        return self.choices(
            [typical_ids, (f"{prefix}1", "1"), edge_case_ids], [7, 2, 1]
        )[0]

    def feature(
        self, map_label: str, is_polygon: bool, district_column: str, **extra_columns
    ) -> dict:
        status = self.choices(
            ["ACTIVE", "RETIRED", "PENDING", "Active", "ACTIVE ", None],
            [30, 3, 6, 1, 1, 1],
        )[0]
        if not is_polygon:
            wkt = line_wkt(*self.line())
        elif self.random() < 0.1:
            wkt = polygon_wkt([self._rewritten(rectangle(0, 0, 2, 3))])
        else:
            wkt = polygon_wkt(
                *(
                    self.tangled_polygon()
                    if status == "PENDING"
                    else self.valid_polygon()
                )
            )
        return {
            "map_label": map_label,
            "life_cycle_status_code": status,
            "file_status_code": self.choice(["GS", "GS", "HI", None]),
            "file_type_description": self.choice(
                ["Licence", ' a "quoted",\r\nbroken\\line ', "", None]
            ),
            "project_type": self.choice(["Site", "Réserve", None]),
            "amendment_id": self.choice([0, 0, 1, 2, None]),
            district_column: self.choice(["DSI", "DSI", "DNI", "dsi", None]),
            "shape": self._respelled(wkt),
            **extra_columns,
        }

    def label(self, prefix: str) -> str:
        return " ".join(part or "" for part in self.ids(prefix))

    def stated_length(self) -> float | None:
        return self.choice([0.128, 0.256, 0.5, 1.25, 0.0, 384.0, None])


def _generate_layers(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def random_zone_wkt() -> str:
        return polygon_wkt(*rng.valid_polygon(16))

    territory_wkt = polygon_wkt([rectangle(-400, -300, 8, 260), diamond(-8, 8, 6)])
    organization_names = [
        "Orrowan Nations",
        "Orrowan Nations",
        "Orrowan Nations ",
        "ORROWAN NATIONS",
        "Zel / O'Tam Société",
        "",
        None,
    ]
    units = [
        {"landscape_unit_name": name, "shape": polygon_wkt([ring])}
        for name, ring in [
            ("O'Hara, Upper", rectangle(-320, -320, 0, 0)),
            ("Łake ", [(0, -320), (320, -320), (0, 0), (0, -320)]),
            ("Łake", [(0, 0), (320, -320), (320, 8), (0, 8), (0, 0)]),
            ("Ridge", rectangle(-320, 0, -2, 320)),
            ("Ridge", rectangle(200, 200, 320, 320)),
            ("Far", rectangle(100, 10, 200, 320)),
            ("Flat", [(0, 9), (4, 9), (8, 9), (0, 9)]),
        ]
    ]
    return {
        "consultation_areas": [
            *(
                {"contact_organization_name": "Orrowan Nations", "shape": shape}
                for shape in (territory_wkt, territory_wkt, None)
            ),
            *(
                {"contact_organization_name": name, "shape": random_zone_wkt()}
                for name in organization_names * 2
            ),
        ],
        "landscape_units": [
            *units,
            {"landscape_unit_name": "Lost", "shape": "POLYGON EMPTY"},
        ],
        "harvest_areas": [
            {
                "treaty_side_agreement_id": area_id,
                "area_type": rng.choices(
                    ["Important Harvest Area", "important harvest area", None],
                    [10, 1, 1],
                )[0],
                "status": rng.choices(["ACTIVE", "RETIRED", None], [8, 3, 1])[0],
                "shape": polygon_wkt(*rng.valid_polygon(6)),
            }
            for area_id in AREA_IDS * 2
        ],
        "nation_areas": [
            {"fn_area_r": name, "shape": random_zone_wkt()}
            for name in ["Hul & Mow", "Osk / Lum", "Tam'et", "Łuʔa", None] * 2
        ],
    }


def _generate_road_line(rng: RandomDataGenerator) -> dict:
    file_id, section_id = rng.ids("R")
    session_timestamp = datetime(2025, 3, 9, 1) + timedelta(
        minutes=30 * rng.randint(0, 30), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "forest_file_id": file_id,
        "road_section_id": section_id,
        "entry_timestamp": rng.time(),
        "update_timestamp": rng.choice([rng.time(), session_timestamp]),
        "revision_count": rng.choice([0, 1, 2, None]),
        "retirement_date": rng.choice([None, None, None, rng.time()]),
        "change_timestamp4": rng.time(),
        "update_userid": rng.choice(ACCOUNTS),
        "shape": rng.feature("", False, "district")["shape"],
    }


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = RandomDataGenerator(seed)
    amendments = [
        dict(
            zip(("forest_file_id", "cutting_permit_id"), rng.ids("A")),
            amend_status_date=rng.time(),
            entry_timestamp=rng.time(),
        )
        for _ in range(70)
    ]
    permits = [
        {
            "forest_file_id": f"S{rng.randint(1, 22)}",
            "entry_timestamp": rng.time(),
            "update_userid": rng.choice(ACCOUNTS),
        }
        for _ in range(40)
    ]
    tables = {
        **_generate_layers(rng),
        "harvest_amend": amendments + amendments[:8],
        "special_use_permit": permits + permits[:6],
        "road_lines": [_generate_road_line(rng) for _ in range(110)],
        "harvest_auth": [
            rng.feature(
                rng.label("A"),
                True,
                "admin_district_code",
                file_type_code=rng.choice(["A01", "B20", None]),
                issue_date=rng.time(),
                current_expiry_date_calc=rng.choice(
                    [rng.time(), datetime(2026, 8, 31), datetime(2099, 1, 1)]
                ),
            )
            for _ in range(110)
        ],
        "road_sections": [
            rng.feature(
                rng.label("R"),
                False,
                "geographic_district_code",
                file_type_code=rng.choices(["R20", "R01", None], [1, 8, 1])[0],
                road_section_id=rng.choice(["1", "2", None]),
                road_section_length=rng.stated_length(),
                award_date=rng.time(),
                expiry_date=rng.choice([rng.time(), datetime(2025, 9, 1), None]),
            )
            for _ in range(110)
        ],
        "special_use_poly": [
            rng.feature(
                f"S{rng.randint(3, 25)}",
                True,
                "admin_district_code",
                retirement_date=rng.choice([None, None, None, rng.time()]),
            )
            for _ in range(50)
        ],
        "recreation_poly": [
            rng.feature(
                f"REC{rng.randint(1, 15)}",
                True,
                "geographic_district_code",
                project_established_date=rng.time(),
            )
            for _ in range(50)
        ],
        "recreation_lines": [
            rng.feature(
                f"REC{rng.randint(10, 30)}",
                False,
                "district_code",
                project_established_date=rng.time(),
                feature_length=rng.stated_length(),
            )
            for _ in range(50)
        ],
    }
    for rows in tables.values():
        for objectid, row in zip(rng.sample(range(-5, 1000), len(rows)), rows):
            row["objectid"] = objectid
    return tables

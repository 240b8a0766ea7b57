"""Test reports on small synthetic walks, with expected results computed by hand instead of SQL."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.build import (
    T0,
    create_arrow_table,
    at,
    ring_to_json,
    build_ping_rows,
    rows_of,
)
from zoneflow.plans import get_all_plans
from zoneflow.sources.schemas import TABLE_SCHEMAS

HOUR, DAY = 3600, 86_400
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)

# The x range of each room; all span y = 0 to 10. Area 900 is a desk inside check-in.
ROOMS = {102: (0, 10), 103: (20, 30), 105: (40, 50), 106: (60, 70), 900: (0, 4)}
CHECK = (7, 5)
DESK = (2, 5)
SECURITY = (25, 5)
LOUNGE = (45, 5)
PIER = (65, 5)
OUT = (13, 14)
NEW_SECURITY = (150, 130)


def build_saved_row(device: str, case_id: int, *first_seen_offsets: int) -> tuple:
    area_values = [
        value
        for offset in first_seen_offsets
        for value in (at(offset), at(offset), 0, "Just Seen")
    ]
    return (device, *area_values, None, None, None, None, case_id)


SITE_TABLES = {
    "area": [
        (n, ring_to_json([(a, 0), (b, 0), (b, 10), (a, 10)]))
        for n, (a, b) in ROOMS.items()
    ],
    "odcase": [
        (1, "", 102, "[999, 103]"),
        (2, "", 102, "[999,103]"),
        (3, "", 105, "[]"),
    ],
    "wifi_main": [
        build_saved_row("a", 1, -HOUR, 100 - HOUR),
        build_saved_row("a", 2, -HOUR, 160 - HOUR),
        *[build_saved_row("b", 2, -HOUR, 200 - HOUR)] * 2,
        build_saved_row("c", 9, 50, 50),
    ],
    "job_requests": [
        (
            1,
            2,
            "2024-03-04 00:00:00",
            "2024-03-04 00:01:00",
            [102, 103, 106],
            None,
            "",
            "N",
        ),
        (2, 2, None, None, [102, 103], None, "", "N"),
    ],
}


@dataclass(frozen=True)
class Example:
    walks: dict
    columns: str
    rows: list[tuple]
    where: str = "true"


def build_security_walks(start: int, transit_seconds: int, n_devices: int) -> dict:
    walk = [(SECURITY, start), (LOUNGE, start + transit_seconds)]
    return {f"{start}-{n}": walk for n in range(n_devices)}


ROTATING_MAC_WALKS = {
    "old": [(CHECK, 0), (CHECK, 30), (SECURITY, 60)],
    "new": [(SECURITY, 240), (LOUNGE, 270), (LOUNGE, 300)],
}

EXAMPLES = {
    "route_transit_times": Example(
        {
            "a": [
                (CHECK, 0),
                (CHECK, 30),
                (SECURITY, 100),
                (CHECK, 130),
                (LOUNGE, 200),
                (PIER, 500),
            ]
        },
        "hop left_at transit_seconds between_seconds",
        [(1, at(30), 100, 70), (2, at(100), 100, 100), (3, at(200), 300, 300)],
    ),
    "route_dropout_reasons": Example(
        {
            "back": [(SECURITY, 0), (CHECK, 30), (SECURITY, 60)],
            "gone": [(CHECK, 0), (None, 90)],
            "tied": [(CHECK, 0), (SECURITY, 30), (LOUNGE, 30)],
        },
        "climac hop to_area reason reached_at last_heard",
        [
            ("back", 1, 103, "seen_earlier", at(30), at(60)),
            ("gone", 1, 103, "never_seen", at(0), at(90)),
            ("tied", 2, 105, "tie", at(30), at(30)),
        ],
    ),
    "transit_time_by_hour": Example(
        {
            str(s): [(CHECK, 0), (SECURITY, s), (LOUNGE, s + 10)]
            for s in (100, 200, 600)
        },
        "from_area hour n_devices mean_seconds median_seconds p90_seconds",
        [(102, at(0), 3, 300, 200, 520), (103, at(0), 3, 10, 10, 10)],
    ),
    "slow_transit_hours": Example(
        {
            **build_security_walks(0, 100, 1),
            **build_security_walks(HOUR, 100, 1),
            **build_security_walks(2 * HOUR, 100, 1),
            **build_security_walks(DAY, 150, 3),
            **build_security_walks(DAY + HOUR, 151, 3),
            **build_security_walks(DAY + 2 * HOUR, 900, 2),
            **build_security_walks(9 * DAY, 900, 3),
        },
        "hour median_seconds usual_seconds slow",
        [
            (at(DAY), 150, 100, False),
            (at(DAY + HOUR), 151, 100, True),
            (at(DAY + 2 * HOUR), 900, 100, False),
            (at(9 * DAY), 900, None, False),
        ],
        where="n_devices > 1",
    ),
    "transitions_per_trip": Example(
        {"a": [(SECURITY, 0), (CHECK, 14_401), (SECURITY, 28_801), (LOUNGE, 28_831)]},
        "trip_no trip_start transit_seconds",
        [(2, at(14_401), 14_430)],
    ),
    "timed_passages": Example(
        {
            "a": [
                (CHECK, 30),
                (CHECK, 60),
                (LOUNGE, 3660),
                (CHECK, 4000),
                (LOUNGE, 7601),
            ]
        },
        "left_at arrived_at seconds",
        [(at(60), at(3660), 3600)],
    ),
    "transit_completion_curve": Example(
        {
            "fast": [(CHECK, 0), (LOUNGE, 100)],
            "lost": [(CHECK, 0), (None, 150)],
            "slow": [(CHECK, 0), (LOUNGE, 200)],
            "stuck": [(CHECK, 0), (SECURITY, 300)],
            "there": [(LOUNGE, 0), (CHECK, 0)],
        },
        "seconds n_underway n_arrived n_lost arrived_share",
        [
            (100, 4, 1, 0, 0.25),
            (150, 3, 0, 1, 0.25),
            (200, 2, 1, 0, 0.625),
            (300, 1, 0, 1, 0.625),
        ],
    ),
    "congestion_curve": Example(
        build_security_walks(0, 100, 1)
        | build_security_walks(299, 200, 1)
        | build_security_walks(599, 300, 1),
        "crowd n_devices median_seconds p90_seconds",
        [(0, 2, 200, 280), (1, 1, 200, 200)],
    ),
    "area_visits": Example(
        {"a": [(SECURITY, 0), (SECURITY, 300), (SECURITY, 300), (SECURITY, 601)]},
        "visit_no first_seen last_seen n_pings seconds away_seconds",
        [(1, at(0), at(300), 3, 330, None), (2, at(601), at(601), 1, 30, 301)],
    ),
    "area_occupancy": Example(
        {"a": [(SECURITY, 0), (SECURITY, 0), (SECURITY, 30)], "b": [(SECURITY, 29)]},
        "area_id hour n_devices mean_present max_present",
        [(103, at(0), 2, 0.025, 2)],
        where="max_present > 0",
    ),
    "daily_peak_occupancy": Example(
        {"a": [(SECURITY, DAY - 200)], "b": [(SECURITY, DAY - 50)]},
        "day peak_devices peak_at peak_seconds",
        [(MONDAY, 2, at(DAY - 50), 50), (TUESDAY, 2, at(DAY), 100)],
    ),
    "area_flow_balance": Example(
        {"a": [(SECURITY, 600), (SECURITY, 870)], "b": [(SECURITY, 0)]},
        "period_start n_entries n_exits n_inside",
        [(at(0), 2, 1, 1), (at(900), 0, 1, 0)],
    ),
    "dwell_category_mix": Example(
        {str(n_pings): [(LOUNGE, 0)] * n_pings for n_pings in (1, 3, 18, 19)},
        "category n_devices minutes share",
        [("1-9", 2, 11, 0.5), ("10-19", 1, 10, 0.25), ("Just Seen", 1, 0, 0.25)],
        where="n_devices > 0",
    ),
    "origin_destination_matrix": Example(
        {str(s): [(CHECK, 0), (SECURITY, s)] for s in (0, 10, 40)}
        | {"stays": [(CHECK, 0)]},
        "from_area to_area n_devices share min_seconds mean_seconds median_seconds",
        [(102, 103, 2, 0.5, 10, 25, 25)],
    ),
    "top_routes": Example(
        {
            "a": [(CHECK, 0), (SECURITY, 10), (LOUNGE, 20), (PIER, 50)],
            "b": [(CHECK, 0), (SECURITY, 0), (LOUNGE, 10), (PIER, 20)],
        },
        "route_rank first_area third_area n_devices mean_seconds",
        [(1, 103, 106, 2, 30), (2, 102, 105, 1, 20)],
    ),
    "area_moves": Example(
        {"a": [(DESK, 0), (DESK, 30), (OUT, 60), (SECURITY, 330), (LOUNGE, 631)]},
        "from_area to_area n_moves n_devices median_seconds",
        [(900, 103, 1, 1, 330)],
    ),
    "frequent_area_sets": Example(
        {f"a{n}": [(CHECK, 0), (PIER, 30)] for n in range(10)}
        | build_security_walks(0, 30, 9)
        | {"b": [(LOUNGE, 0)], "c": [(OUT, 0)]},
        "area_ids n_areas n_devices lift",
        [("102,106", 2, 10, 2)],
    ),
    "area_overlaps": Example(
        {"a": [(DESK, 0)], "b": [(CHECK, 0), (CHECK, 10), (DESK, 30)]},
        "area_a area_b n_shared share_of_a share_of_b n_tied",
        [(102, 900, 2, 0.5, 1, 1)],
    ),
    "position_heatmap": Example(
        {
            "a": [((-1, 5), 2 * HOUR), ((-1, 5), 5 * HOUR)],
            "b": [((-5, 9), DAY + 5 * HOUR), ((0, 0), HOUR), ((0, 0), 0)],
        },
        "cell_x cell_y n_pings n_devices busiest_hour",
        [(-1, 1, 3, 2, 5), (0, 0, 2, 1, 0)],
    ),
    "dwell_hotspots": Example(
        {str(n): [(CHECK, 0), (OUT, 30)] for n in range(6)}
        | {"wanderer": [((100 * n, 100), n) for n in range(6)]},
        "cell_x cell_y n_cells n_pings n_devices n_uncovered",
        [(1, 1, 2, 12, 6, 6)],
    ),
    "nearest_area": Example(
        {"a": [(OUT, 0), ((15, 5), 0), ((100, 5), 0), (SECURITY, 0), (None, 0)]},
        "ping_id area_id metres",
        [(0, 102, 5), (1, 102, 5), (2, 106, 30)],
    ),
    "device_track_summary": Example(
        {
            "a": [
                ((0, 0), 0),
                ((36, 48), 30),
                ((36, 138), 60),
                ((36, 229), 90),
                ((0, 0), 391),
            ]
        },
        "n_fixes n_jumps metres seconds speed",
        [(5, 1, 150, 60, 2.5)],
    ),
    "smoothed_presence": Example(
        {"a": [(SECURITY, 0), (SECURITY, 30), (PIER, 60), (SECURITY, 90)]},
        "area_id n_fixes total n_changed",
        [(103, 4, 2, 1)],
    ),
    "fill_track_gaps": Example(
        {"a": [(SECURITY, 0), (PIER, 60), (CHECK, 361)]},
        "area_id n_fixes n_filled first_seen",
        [
            (102, 1, 0, at(361)),
            (103, 1, 0, at(0)),
            (105, 0, 1, at(30)),
            (106, 1, 0, at(60)),
        ],
    ),
    "returning_devices": Example(
        {"a": [(OUT, DAY - 1), (None, 2 * DAY)], "A": [(OUT, 0)]},
        "first_day days_later n_devices share",
        [(MONDAY, 0, 2, 1), (MONDAY, 2, 1, 0.5)],
    ),
    "suspect_devices": Example(
        {
            "machine": [(SECURITY, day * DAY) for day in range(3)],
            "shared": [(point, time) for point in (CHECK, PIER) for time in range(3)],
            "glitch": [(point, time) for point in (CHECK, PIER) for time in range(2)],
        },
        "climac home_x n_split_times stationary shared",
        [("machine", 25, 0, True, False), ("shared", 7, 3, False, True)],
    ),
    "link_rotated_addresses": Example(
        ROTATING_MAC_WALKS
        | {"sooner": [((48, 9), time) for time in (330, 331, 332)]}
        | {"nearer": [(LOUNGE, time) for time in (331, 332, 333)]},
        "climac chain_id link_no",
        [
            ("nearer", "nearer", 1),
            ("new", "old", 2),
            ("old", "old", 1),
            ("sooner", "old", 3),
        ],
    ),
    "area_transitions": Example(ROTATING_MAC_WALKS, "climac", []),
    "passenger_transitions": Example(
        ROTATING_MAC_WALKS,
        "climac area1_first_seen area3_first_seen",
        [("old", at(0), at(270))],
    ),
    "ping_quality_report": Example(
        {
            "a": [(SECURITY, 0), (SECURITY, 0, HOUR), (None, 30), (OUT, 60, HOUR + 1)],
            "b": [(SECURITY, -T0, T0)],
            None: [(SECURITY, 0)],
        },
        "day n_pings n_no_device n_bad_time n_no_point n_outside n_late n_repeats n_devices",
        [(MONDAY, 6, 1, 1, 1, 1, 1, 1, 2)],
    ),
    "report_transition_runs": Example(
        {
            "a": [(CHECK, 0), (SECURITY, 60)],
            "b": [(CHECK, 0), (SECURITY, 61)],
            "c": [(OUT, 0)],
            None: [(CHECK, 0), (SECURITY, 30)],
        },
        "request_id slot n_pings n_devices n_remaining",
        [
            (1, 1, 3, 2, 3),
            (1, 2, 2, 1, 1),
            (1, 3, 0, 0, 0),
            (2, 1, 3, 2, 3),
            (2, 2, 3, 2, 2),
        ],
    ),
    "redraw_area": Example(
        {
            "a": [(CHECK, 0), (SECURITY, 30)],
            "b": [(CHECK, 0), (NEW_SECURITY, 60)],
            "c": [(CHECK, 0), (SECURITY, 30), (NEW_SECURITY, 60)],
            "d": [(CHECK, 0), (SECURITY, 30), (NEW_SECURITY, 30)],
        },
        "request_id climac change old_first_seen new_first_seen",
        [
            (2, "a", "lost", at(30), None),
            (2, "b", "gained", None, at(60)),
            (2, "c", "changed", at(30), at(60)),
            (2, "d", "same", at(30), at(30)),
        ],
    ),
    "saved_results_by_area": Example(
        {},
        "case_id climac area_id",
        [(1, "a", 103), (2, "a", 103), (2, "b", 103), (2, "b", 103), (9, "c", None)],
        where="slot = 2",
    ),
    "saved_arrivals_by_area": Example(
        {},
        "area_id hour n_devices n_cases",
        [(102, at(-HOUR), 2, 2), (103, at(-HOUR), 2, 2)],
    ),
    "saved_case_summary": Example(
        {},
        "case_id n_devices median_seconds previous_id change_seconds",
        [(1, 1, 100, None, None), (2, 2, 180, 1, 80), (3, 0, None, None, None)],
    ),
    "audit_saved_results": Example(
        {},
        "case_id problem n",
        [
            (2, "repeated_device", 1),
            (3, "no_rows", 0),
            (9, "no_case", 1),
            (9, "out_of_order", 1),
        ],
    ),
    "export_chart_data": Example(
        {},
        "column_name bar_no hour total category n",
        [
            ("area2_category", 1, None, None, "Just Seen", 4),
            ("area2_first_seen", 1, at(-HOUR), None, None, 4),
            ("area2_last_seen", 1, at(-HOUR), None, None, 4),
            ("area2_total", 1, None, 0, None, 4),
        ],
        where="column_name > 'area2'",
    ),
    "add_area_columns": Example(
        {}, "climac area2_total area5_total", [("a", 0, None)], where="case_id = 1"
    ),
    "area_distribution": Example({}, "value n bar_no", [("Just Seen", 5, 1)]),
    "join_device_area_stats": Example(
        {"a": [(CHECK, 0), (CHECK, 30), (CHECK, 60), (LOUNGE, 600)], "b": [(OUT, 0)]},
        "climac main_total area1_total area2_total area3_first_seen",
        [("a", 10, 2, None, at(600)), ("b", 0, None, None, None)],
    ),
    "filter_ordered_sequence": Example(
        {
            "returns": [(CHECK, 0), (SECURITY, 30), (CHECK, 60), (LOUNGE, 90)],
            "ties": [(CHECK, 0), (SECURITY, 30), (LOUNGE, 30)],
            "was ahead": [(SECURITY, 0), (CHECK, 30), (SECURITY, 60), (LOUNGE, 90)],
        },
        "climac",
        [("returns",)],
    ),
    "fastest_area_paths": Example(
        {
            **build_security_walks(0, 90, 3),
            **{f"near {n}": [(CHECK, 0), (SECURITY, 60)] for n in range(3)},
            **{f"slow {n}": [(CHECK, 0), (LOUNGE, 600)] for n in range(3)},
        },
        "from_area to_area seconds n_links next_area",
        [(102, 103, 60, 1, 103), (102, 105, 150, 2, 103), (103, 105, 90, 1, 105)],
    ),
    "travel_groups": Example(
        {
            name: [((60 * n, y), 30 * n) for n in range(5)]
            for name, y in zip("abcd", (0, 2, 4, 9))
        },
        "climac group_id group_size",
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    ),
    "collapse_repeated_pings": Example(
        {"a": [(CHECK, 0, 15), (SECURITY, 10), (None, 20), (LOUNGE, 30)]},
        "window_start ping_id n_pings",
        [(T0, 0, 3), (T0 + 30, 3, 1)],
    ),
    "presence_all_areas": Example(
        {"a": [(DESK, 0), (CHECK, 30), (SECURITY, 60)]},
        "area_id n_pings arrival_no",
        [(102, 2, 1), (103, 1, 3), (900, 1, 1)],
    ),
    "transitions_all_requests": Example(
        {
            name: [(CHECK, 0), (SECURITY, 30), (PIER, end)]
            for name, end in (("a", 60), ("b", 61))
        },
        "request_id climac area_id first_seen",
        [(1, "a", 103, at(30)), (2, "a", 103, at(30)), (2, "b", 103, at(30))],
        where="slot = 2",
    ),
    "validate_requests": Example(
        {},
        "request_id status start_epoch end_epoch route",
        [(1, "ok", T0, T0 + 60, [102, 103, 106]), (2, "ok", None, None, [102, 103])],
    ),
    "compare_transit_periods": Example(
        {
            **build_security_walks(0, 60, 1),
            **build_security_walks(DAY, 90, 1),
            **build_security_walks(7 * DAY - 10, 500, 1),
            **build_security_walks(7 * DAY, 90, 1),
            **build_security_walks(8 * DAY, 120, 1),
        },
        "n_before n_after median_before median_after slower_share z_score",
        [(2, 2, 75, 105, 0.875, round(1.5**0.5, 9))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each one leaves most cores idle."""

    def run_example(name, data_dir):
        example = EXAMPLES[name]
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        for table, rows in {
            **SITE_TABLES,
            "pings": build_ping_rows(example.walks),
        }.items():
            pq.write_table(
                create_arrow_table(rows, TABLE_SCHEMAS[table]),
                data_dir / f"{table}.parquet",
            )
        rows = get_all_plans()[name](session, str(data_dir)).filter(example.where)
        return rows_of(rows, *example.columns.split())

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_computed_rows(results, name):
    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    assert [
        tuple(map(round_if_float, row)) for row in results[name].result()
    ] == EXAMPLES[name].rows

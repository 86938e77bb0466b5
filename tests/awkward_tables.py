"""Small edge-case versions of all input tables. All records are synthetic.

Each large table is skewed, with one hot key in about a third of the rows.
"""

import datetime
import random

NAN, INF = float("nan"), float("inf")
START = datetime.datetime(2024, 1, 30, 22)

MAPPED_CODES = [
    "DIAG1",
    "DIAG2",
    "DRUG1",
    "LAB1",
    "POCLAB2",
    "DRUGLAB1",
    "PROC1",
    "DRUGZERO",
    "DIAGMINUS",
    "LAB9",
]
OTHER_CODES = [None, "", "diag1", " LAB1", "DIAG404", "DIAGLAB404", "NOTE1"]
BAD_DATES = [
    None,
    "",
    "2019-02-30",
    "0000-01-01",
    "2020-07",
    "21-3-9",
    " 2018-01-02",
    "2018-01-02\n",
    "２０１８-1-2",
]


def _make_date_text(rng, first_year=2012):
    if rng.random() < 0.06:
        return rng.choice(BAD_DATES)
    date = datetime.date(first_year, 1, 1) + datetime.timedelta(
        rng.randrange((2024 - first_year) * 365)
    )
    return (
        date.isoformat()
        if rng.random() < 0.8
        else f"{date.year}-{date.month}-{date.day}"
    )


def _make_events(rng):
    rows = []
    for _ in range(600):
        code = rng.choice(MAPPED_CODES[:-1] * 3 + OTHER_CODES)
        value = {"DRUGZERO": 0.0, "DIAGMINUS": -rng.randint(1, 4) / 2}.get(
            code, rng.randint(-2, 12) / 4
        )
        value = rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.1 else value
        patient_id = 7 if rng.random() < 0.33 else rng.randint(-2, 40)
        description = rng.choice(
            [
                None,
                "",
                'a, "b"',
                "c:\\d\\",
                "two\nlines\r\n",
                "a\rb",
                '"',
                " #",
                "µg ×10³",
            ]
        )
        rows.append((patient_id, code, description, _make_date_text(rng), value))
    invalid_date_event = (50, "DIAG1", None, "never", 1.0)
    unmapped_code_event = (51, "NOTE1", None, "2020-01-01", 1.0)
    return rows + [rows[0]] * 60 + [invalid_date_event, unmapped_code_event]


def _make_death_notices(rng):
    rows = [
        (rng.randint(15, 45), _make_date_text(rng, 2018), rng.choice([1, 1, 0, None]))
        for _ in range(25)
    ]
    return (
        rows
        + rows[:2]
        + [(1, None, 1), (2, "2023-6-1", 1), (3, "2021-01-31", 1), (4, "2022-01-01", 1)]
    )


def _make_csv_lines(rng):
    # Deliberately malformed lines mixed with valid ones.
    edge_case_lines = [
        "patient_id,event_id,event_description,timestamp,value",
        "",
        " ",
        ",,,,",
        ",DIAG1,x,2024-01-01,1",
        "1,DIAG1,x,2024-01-01",
        "1,DIAG1,x,2024-01-01,1,",
        '1,DIAG1,"open,2024-01-01,1',
        '1,DIAG1,in"side,2024-01-01,1',
        '1,DIAG1,"a"b,2024-01-01,1',
        '1,DIAG1, "a",2024-01-01,1',
        '"50","DIAG1","""quoted"", with a comma","2024-1-2","+1.5e0"',
        '5,"","""",2024-01-03,""',
        '5,LAB1,"back\\",2024-01-03,N/A',
        '6,LAB1,"' + 'long ""text"", ' * 3000 + '",2024-01-03,2',
        "1234567890123456789,DIAG1,x,2024-01-01,1",
        "123456789012345678,DIAG1,x,2024-01-01,1",
        "-1,DIAG1,x,2024-01-01,1",
        "1,DIAG1,x,2024-02-30,1",
        *(
            f"8,DRUG1,x,2024-01-01,{value}"
            for value in ("<0.5", "1e999", ".5", "5.", " 1", "Infinity", "1d", "na")
        ),
    ]
    valid_lines = [
        f"{rng.choice([7, rng.randint(0, 60)])},{rng.choice(MAPPED_CODES)},x,"
        f"{rng.choice([2015, 2024, 2024])}-{rng.randint(1, 4)}-{rng.randint(1, 28)},{rng.choice(['1', '9.5', 'NA'])}"
        for _ in range(120)
    ]
    lines = edge_case_lines + valid_lines + valid_lines[:5]
    return [
        (line_id, f"delivery-{line_id % 3}.csv", line)
        for line_id, line in enumerate(lines)
    ]


def _make_svmlight_lines(rng, n_lines):
    # Deliberately malformed lines mixed with valid ones.
    lines = [
        *(
            "",
            "   ",
            "# only a comment",
            "1",
            " 0  3:1e-2   7:-2 # 1:x",
            "1 0003:1 3190:0#",
        ),
        *(
            "2 1:1",
            "1.0 1:1",
            "+1 1:1",
            "3:1",
            "1\t3:1",
            "1 3:nan",
            "1 3:",
            "1 :3",
            "1 3:1:2",
            "1 3:.5",
            "1 3:1e999",
        ),
        *(
            "1 0:1",
            "1 3191:1",
            f"1 {'9' * 30}:1",
            "1 5:1 5:2",
            "1 6:1 5:1",
            "1 9:1 0:1",
            "1 0:1 x",
        ),
        "0 " + " ".join(f"{feature_id}:0.5" for feature_id in range(1, 3191)),
    ]
    for _ in range(n_lines):
        label = rng.randint(0, 1)
        feature_probs = {
            1: 0.2 + 0.5 * label,
            2: 0.9,
            3: 0.1,
            4: 0.6,
            5: 1.0,
            6: 0.95 - 0.3 * label,
        }
        values = {
            2: rng.randint(-4, 4 + 4 * label) / 4,
            4: -rng.randint(0, 2 + label),
            6: 1,
        }
        pairs = [
            f"{f}:{values.get(f, rng.randint(1, 3) / 4)}"
            for f, p in feature_probs.items()
            if rng.random() < p
        ]
        lines.append(" ".join([str(label), *pairs, ""]))
    return list(enumerate(lines, -3))


def _predictions(rng):
    rows = []
    for _ in range(400):
        model_name = rng.choice(["a", "B", "é", "a ", "never", "always"])
        site = rng.choice(["North", "North", "north ", None, "No deaths"])
        y_true = 0 if site == "No deaths" else rng.choice([0, 0, 1, 1, None, 2])
        y_pred = {"never": 0, "always": 1}.get(
            model_name, rng.choice([0, 1, 0, 1, None, -1])
        )
        scored_at = START + datetime.timedelta(hours=rng.choice([0, 1, 3, 30]))
        rows.append(
            (
                rng.choice([1, rng.randint(2, 40), rng.randint(2, 40)]),
                model_name,
                site,
                scored_at,
                y_true,
                y_pred,
            )
        )
    return (
        rows
        + rows[:10]
        + [
            (99, "one class", "North", START, 1, 1),
            (99, "unusable", None, START, None, 1),
        ]
    )


def _readings(rng):
    base_value = rng.randint(-40, 40) / 8
    low_cardinality = [
        float(rng.randint(0, 2)),
        float(rng.random() < 0.8),
        rng.choice([0.0, -0.0, 1.0]),
    ]
    rarely_missing = (
        rng.choice([None, NAN, INF]) if rng.random() < 0.03 else rng.random()
    )
    return [
        base_value,
        -2 * base_value,
        7.0,
        *low_cardinality,
        rarely_missing,
        rng.gauss(0, 1),
        1e6 + rng.random(),
        -(base_value**2),
    ]


def _make_invalid_feature_lists():
    return [None, [], [1.0] * 9, [1.0] * 11, [None] * 10, [NAN] * 10, [-INF] * 10]


def _make_samples(rng):
    rows = []
    for _ in range(260):
        x = _readings(rng)
        y = round(4 * (x[0] + 6 * x[4] + 2 * x[3] + 3 * x[7] + rng.random())) / 4
        rows.append((rng.choice([17, 17, 17, None, 1, 1, rng.randint(2, 12)]), x, y))
    constant_features = [(20, [1.0] * 10, float(y)) for y in range(14)]
    constant_target = [(21, _readings(rng), 0.1) for _ in range(14)]
    invalid_rows = [(22, _readings(rng), y) for y in (None, NAN, INF)] + [
        (3, x, 1.0) for x in _make_invalid_feature_lists()[:4]
    ]
    return [
        (sample_id, *row)
        for sample_id, row in enumerate(
            rows + rows[:20] + constant_features + constant_target + invalid_rows, -5
        )
    ]


def _make_points(rng):
    feature_lists = [_readings(rng) for _ in range(150)] + _make_invalid_feature_lists()
    return [
        (point_id, rng.choice([17, 17, None, 1, 20, 99]), x)
        for point_id, x in enumerate(feature_lists)
    ]


def _make_tree(rng, depth, lopsided=False):
    """Generate a random tree as preorder rows of (feature, value, left offset, right offset)."""
    if depth == 0:
        return [(None, rng.randint(-20, 20) / 2, None, None)]
    left = _make_tree(rng, 0 if lopsided else depth - 1)
    right = _make_tree(rng, depth - 1, lopsided)
    split = (
        (0, 5 - depth / 4)
        if lopsided
        else (rng.choice([0, 1, 3, 6, 7, 9]), rng.randint(-4, 4) / 4)
    )
    return [(*split, 1, len(left) + 1), *left, *right]


def _make_tree_nodes(rng):
    trees = {
        1: _make_tree(rng, 0),
        2: _make_tree(rng, 6),
        3: _make_tree(rng, 40, lopsided=True),
        4: _make_tree(rng, 4),
        5: _make_tree(rng, 2),
    }
    corrupt_tree = trees[4]
    corrupt_tree[2] = (*corrupt_tree[2][:3], None)
    corrupt_tree[9] = (None, *corrupt_tree[9][1:])
    corrupt_tree[24] = (*corrupt_tree[24][:2], None, None)
    missing_nodes = {(4, 18), (5, 0)}
    return [
        (model_id, row_no, *node)
        for model_id, nodes in trees.items()
        for row_no, node in enumerate(nodes)
        if (model_id, row_no) not in missing_nodes
    ]


def _make_observations(rng):
    rows = []
    for agent_id, n_steps in {
        42: 240,
        -1: 60,
        2: 90,
        3: 35,
        4: 1,
        5: 30,
        6: 30,
    }.items():
        seq, episode = rng.randint(-20, 5), 0
        for step in range(n_steps):
            seq += rng.choice([1, 1, 1, 2, 10**12])
            episode += rng.choice([0] * 20 + [1, -1])
            state = (
                rng.choice([None, -1, 100])
                if rng.random() < 0.04
                else rng.choice([0, 0, 0, 1, 2, 3, 50, 99])
            )
            action = (
                rng.choice([None, 4])
                if rng.random() < 0.04
                else rng.choice([0, 0, 0, 1, 2, 3])
            )
            reward = (
                rng.choice([None, NAN, INF])
                if rng.random() < 0.06
                else rng.randint(-8, 6) / 2
            )
            hours = step // 2 + (rng.randint(1, 30) if rng.random() < 0.08 else 0)
            rows.append(
                (
                    agent_id,
                    seq,
                    episode,
                    state,
                    action,
                    reward,
                    START + datetime.timedelta(hours=hours),
                )
            )
    rows += (
        rng.sample(rows, 30) + [rows[100]] * 120 + [(8, 1, 0, None, None, None, START)]
    )
    rng.shuffle(rows)
    return rows


def _make_priors(rng):
    keys = [
        (agent_id, state, action)
        for agent_id in (42, 2, 77)
        for state in (0, 1, 2, 3, 7)
        for action in range(4)
    ]
    priors = [
        (*key, rng.choice([-1.0, 0.0, -0.0, 2.5, 2.5, 0.25]))
        for key in keys
        if rng.random() < 0.6
    ]
    return priors + [(3, 0, action, -1.0 - action % 2) for action in range(4)]


def build_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "clinical_events": _make_events(rng),
        "mortality_events": _make_death_notices(rng),
        "event_feature_map": list(enumerate(MAPPED_CODES, 1)),
        "event_csv_lines": _make_csv_lines(rng),
        "svmlight_train": _make_svmlight_lines(rng, 200),
        "svmlight_validate": _make_svmlight_lines(rng, 60),
        "prediction_log": _predictions(rng),
        "regression_samples": _make_samples(rng),
        "regression_points": _make_points(rng),
        "tree_nodes": _make_tree_nodes(rng),
        "agent_observations": _make_observations(rng),
        "q_priors": _make_priors(rng),
    }

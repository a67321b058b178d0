"""A small edge-case dataset. All test data here, including users and malformed lines, is synthetic.

It has three hubs, a clique, a chain, extreme and negative ids, nulls in every nullable column,
duplicate rows, and event logs skewed towards a few links, users and timestamps.
"""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

from tests.support import at, to_bidirectional_links

HUBS = [17, -5, 2**63 - 1]
CLIQUE = [0, 1, 2, 3, 4, 10, -(2**63)]
CHAIN = list(range(100, 105))
USERS_WITH_SAME_FRIENDS = [200, 201, 202]
SPAMMER = 300
REGULAR_USERS = list(range(20, 60))
USERS = HUBS + CLIQUE + REGULAR_USERS

_NAMES = [
    "Ada",
    " ada ",
    "ADA",
    "Zoë",
    "Zoë",
    "ÅSA",
    "åsa",
    "[a:b]",
    "李",
    "🙂",
    "",
    None,
]
_STREETS = ["1 Oak St", '2 Elm St,\t"Flat" 3', "", None]
_CITIES = ["Austin", "Boise", "", None]
_STATES = ["Texas", "Texas", "Texas", "texas", "Ａ", "😀", "", None]
_RESPONSES = [True, False, None]
_BIRTH_DATES = [
    date(1990, 1, 1),
    date(1, 1, 1),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2400, 5, 5),
    None,
]
_BIRTH_DATE_STRINGS = [
    "1/5/1990",
    " 02/30/1990 x",
    "13/1/1990",
    "0/0/1990",
    "2/29/1900",
    "1/1/1",
    "0/0/1",
    "13/1/0",
    "99/99/9999",
    "1/1/19905",
    "7/1/2021",
    "1990-01-05",
    "n/a",
]
_MALFORMED_ADJACENCY_LINES = [
    "",
    ",\t,",
    "user\tfriends",
    "1\t2\t3",
    "1\t\t2",
    "\t1",
    "1\t2,,3",
    "1\t2, 3",
    "1 \t2",
    "1\t2.0",
    "1\t9223372036854775808",
    "1\t+",
    "1,2",
    "1\t٣",
    "1\t2 ",
]
_MALFORMED_PROFILE_LINES = [
    "",
    ",,,",
    "id,a,b,c,d,e,f,g,h,i",
    "1,a,b,c,d,e,f,g,h,",
    "1,a,b,c,d,e,f,g,h,i,j",
]


def make_edge_case_links(seed=0):
    """Return ``(user_id, friend_id)`` rows with duplicates, self-loops, one-way links and nulls."""
    rng = random.Random(seed)
    pairs = [
        (hub, user)
        for hub in HUBS
        for user in USERS
        if user != hub and rng.random() < 0.7
    ]
    pairs += [
        *combinations(CLIQUE, 2),
        *pairwise([REGULAR_USERS[0], *CHAIN]),
        (400, 401),
    ]
    pairs += [
        (a, b)
        for a, b in combinations(REGULAR_USERS, 2)
        if b - a < 5 and rng.random() < 0.5
    ]
    pairs += [
        (user, friend) for user in USERS_WITH_SAME_FRIENDS for friend in (17, 30, 31)
    ]
    links = to_bidirectional_links(pairs) + [
        (SPAMMER, user) for user in rng.sample(USERS, 14)
    ]
    links += [(rng.choice(USERS), rng.choice([*USERS, 999])) for _ in range(30)]
    links += [(17, 17), (1, 1), (500, 500), (501, None), (17, None)]
    return links + rng.sample(links, 40) + [(17, 1)] * 20


def _lists(rng, links):
    rows = []
    for owner in sorted({user for user, _ in links}):
        friends = [friend for user, friend in links if user == owner]
        rng.shuffle(friends)
        rows += [
            (owner, friends[start : start + 12]) for start in range(0, len(friends), 12)
        ]
    rng.shuffle(rows)
    return rows + rows[:3]


def _make_line_records(rng, first_line, other_lines):
    rng.shuffle(other_lines)
    lines = ["\ufeff" + first_line, *other_lines]
    return [
        (3 * index, f"file {index // 40}.txt", line) for index, line in enumerate(lines)
    ]


def _make_adjacency_lines(rng):
    lines = [
        f"{owner}\t"
        + ",".join(f"{friend:+03d}" for friend in friends if friend is not None)
        for owner, friends in _lists(rng, make_edge_case_links(1))
    ]
    lines = [line + rng.choice(["", "", ",", "\t", ",\t,"]) for line in lines]
    return _make_line_records(
        rng,
        "0\t603",
        lines + ["1\t603", "600", "0601\t", "-0\t-00"] + _MALFORMED_ADJACENCY_LINES,
    )


def _make_profile_lines(rng):
    lines = [
        f"{rng.choice(['', ' '])}{user},{rng.choice(_NAMES) or ''},x,\"{user}\tSt\","
        f"{rng.choice(_CITIES) or ''},{rng.choice(_STATES) or ''},,,,{rng.choice(_BIRTH_DATE_STRINGS)}"
        for user in rng.choices(USERS, k=110)
    ]
    return _make_line_records(
        rng, "603,a,b,c,d,e,f,g,h,i", lines + _MALFORMED_PROFILE_LINES
    )


def _random_profile_fields(rng):
    typical_dob = date(1950, 1, 1) + timedelta(days=rng.randrange(20000))
    dob = rng.choice([typical_dob, typical_dob, rng.choice(_BIRTH_DATES)])
    return (
        *(rng.choice(values) for values in (_NAMES, _STREETS, _CITIES, _STATES)),
        dob,
    )


def _random_timestamp(rng):
    """Pick one of a few timestamps, some exactly five minutes or a day apart, skipping some days."""
    return at(
        days=rng.choice([0, 1, 2, 4, 9]), minutes=rng.choice([0, 0, 5, 10, 60, 1439])
    )


def _random_delay(rng):
    just_over_48_hours = timedelta(hours=48, microseconds=1)
    edge_case_delays = [
        timedelta(hours=48),
        just_over_48_hours,
        timedelta(days=7),
        timedelta(seconds=-1),
    ]
    return rng.choice(
        [timedelta(0), timedelta(seconds=1), rng.choice(edge_case_delays)]
    )


def _make_friend_events(rng, links):
    hot_links = to_bidirectional_links([(17, 1), (17, -5), (1, 2)]) + [
        (17, 17),
        (700, 701),
        (701, 700),
    ]
    events = [
        (
            *rng.choice(rng.choice([links, hot_links, make_edge_case_links(2)])),
            event_type,
            _random_timestamp(rng),
        )
        for event_type in rng.choices(
            ["add", "remove", "ADD", None], [12, 7, 1, 1], k=320
        )
    ]
    events += [
        (SPAMMER, rng.choice(CLIQUE), "add", at(days=3, minutes=3 * n))
        for n in range(60)
    ]
    rows = [
        (index, *event, event[-1] + _random_delay(rng))
        for index, event in enumerate(events)
    ]
    return rows + rng.sample(rows, 25)


def _make_profile_updates(rng):
    rows = []
    profile_variants = [_random_profile_fields(rng) for _ in range(4)]
    for index in range(90):
        user = rng.choice([17, 17, 1, 800, rng.choice(USERS), rng.choice(USERS)])
        event_time = _random_timestamp(rng)
        is_deleted = rng.random() < 0.3
        fields = (None,) * 5 if is_deleted else rng.choice(profile_variants)
        rows.append(
            (
                index,
                user,
                is_deleted,
                *fields,
                event_time,
                event_time + _random_delay(rng),
            )
        )
    rows.append((90, -5, True, *(None,) * 5, at(days=20), at(days=20)))
    return rows + rng.sample(rows, 8)


def make_edge_case_tables(seed=0):
    """Return the rows of every stored table, keyed by table name."""
    rng = random.Random(seed)
    links = make_edge_case_links(seed)
    timestamps = [None, *(at(days=-30 * months, minutes=-1) for months in range(8))]
    user_pool = [*USERS, *HUBS, *HUBS, *CHAIN, 400, 999]
    requested_pairs = [rng.choices([*user_pool, None], k=2) for _ in range(150)]
    requested_pairs += [
        (17, -5),
        (-5, 17),
        (1, 17),
        (None, None),
        (700, 701),
        (100, 103),
        (20, 104),
    ] * 4
    return {
        "adjacency_lines": _make_adjacency_lines(rng),
        "profile_lines": _make_profile_lines(rng),
        "friend_lists": _lists(rng, make_edge_case_links(3))
        + [(600, None), (602, []), (17, None)],
        "friend_edges": [(*link, rng.choice(timestamps)) for link in links],
        "profiles": [
            (user, *_random_profile_fields(rng)) for user in [*USERS[:-4], *CHAIN, 900]
        ]
        + [
            (user, name, "", "", "", date(1990, 1, 1))
            for user, name in zip(USERS_WITH_SAME_FRIENDS, _NAMES)
        ],
        "friend_events": _make_friend_events(rng, links),
        "profile_updates": _make_profile_updates(rng),
        "pair_requests": [
            (index, *pair, _random_timestamp(rng))
            for index, pair in enumerate(requested_pairs)
        ],
        "suggestion_feedback": [
            (
                index,
                *rng.choices(user_pool, k=2),
                at(days=index % 28),
                rng.choice(_RESPONSES),
            )
            for index in range(150)
        ],
    }

"""Domain code tables that results must agree with.

These are data, kept in one place so every job maps codes the same way.
"""

from __future__ import annotations

# Pitch-tracking team abbreviations to play-by-play team codes. The Cubs are
# CHN and Arizona appears as ARI or AZ; unknown codes pass through unchanged.
TRACKING_TO_PLAY_TEAM = {
    "LAA": "ANA", "HOU": "HOU", "OAK": "OAK", "TOR": "TOR",
    "ATL": "ATL", "MIL": "MIL", "STL": "SLN", "CHC": "CHN",
    "ARI": "ARI", "AZ": "ARI", "LAD": "LAN", "SF": "SFN", "CLE": "CLE",
    "SEA": "SEA", "MIA": "MIA", "NYM": "NYN", "WSH": "WAS",
    "BAL": "BAL", "SD": "SDN", "PHI": "PHI", "PIT": "PIT",
    "TEX": "TEX", "TB": "TBA", "BOS": "BOS", "CIN": "CIN",
    "COL": "COL", "KC": "KCA", "DET": "DET", "MIN": "MIN",
    "CWS": "CHA", "NYY": "NYA",
}

# Home-team code to park name, used as the "stadium" label of the R path;
# any other code gets "0".
STADIUM_BY_HOME_TEAM = {
    "ANA": "Angel Stadium of Anaheim",
    "ARI": "Chase Field",
    "ATL": "Turner Field",
    "BAL": "Oriole Park at Camden Yards",
    "BOS": "Fenway Park",
    "CHA": "Guaranteed Rate Field",
    "CHN": "Wrigley Field",
    "CIN": "Great American Ball Park",
    "CLE": "Progressive Field",
    "COL": "Coors Field",
    "DET": "Comerica Park",
    "HOU": "Minute Maid Park",
    "KCA": "Kauffman Stadium",
    "LAN": "Dodger Stadium",
    "MIA": "Marlins Park",
    "MIL": "Miller Park",
    "MIN": "Target Field",
    "NYA": "Yankee Stadium",
    "NYN": "Citi Field",
    "OAK": "Oakland Coliseum",
    "PHI": "Citizens Bank Park",
    "PIT": "PNC Park",
    "SDN": "Petco Park",
    "SEA": "Safeco Field",
    "SFN": "AT&T Park",
    "SLN": "Busch Stadium",
    "TBA": "Tropicana Field",
    "TEX": "Globe Life Park in Arlington",
    "TOR": "Rogers Centre",
    "WAS": "Nationals Park",
}

# Fielding position of a lineup entry to its scorer's number; anything else
# (a batting pitcher, a missing position) is 999.
FIELDING_CODE = {
    "C": 2, "1B": 3, "2B": 4, "3B": 5, "SS": 6,
    "LF": 7, "CF": 8, "RF": 9, "DH": 10,
}
UNKNOWN_FIELDING_CODE = 999

# Event codes of the play-by-play data.
EVENT_STRIKEOUT = 3
EVENT_STOLEN_BASE = 4
EVENT_WALK = 14
EVENT_INTENTIONAL_WALK = 15
EVENT_HIT_BY_PITCH = 16
EVENT_SINGLE = 20
EVENT_DOUBLE = 21
EVENT_TRIPLE = 22
EVENT_HOME_RUN = 23
HIT_EVENTS = (20, 21, 22, 23)

# bat_fate_id value meaning the batter went on to score.
FATE_SCORED = 4

"""Declared schemas of every landed document, so JSON is never inferred.

Stat containers with open keys are maps of text. Every numeric leaf is read
as text (a JSON number keeps its exact spelling) and parsed with ``try_cast``
later, so a stray ``-`` or ``"21.0"`` never makes a whole document unreadable.
"""

MLR_RESULTS = """
seasonId string, seasonName string, seriesName string, homeTeamId string,
awayTeamId string, roundId string, roundNumber string, roundName string,
venueName string, status string, dateString string, timeString string,
teams array<struct<teamId string, name string, score string>>
"""

_METRICS = "array<struct<name string, value string>>"

MLR_REPORT = f"""
date string,
teams array<struct<teamId string, metrics {_METRICS},
  players array<struct<playerId string, fullname string, displayName string,
    firstName string, lastName string, startingNumber string, metrics {_METRICS}>>>>
"""

MLR_TIMELINE_EVENT = """
struct<eventId string, name string, matchTimeMs string, matchTime string,
  timeOfDay string, homeTeamScore string, awayTeamScore string,
  options map<string,string>, team struct<teamId string, name string>,
  playerOne struct<playerId string, fullname string>,
  playerTwo struct<playerId string, fullname string>>
"""

MLR_TIMELINE = f"array<{MLR_TIMELINE_EVENT}>"

MLR_SNAPSHOT = """
teams array<struct<teamId string, name string, imagePath string,
  isHomeTeam string, score string,
  metrics array<struct<name string, metricId string, value string>>>>
"""

_URC_SIDE = """struct<id string, name string, shortName string, score string,
  imageUrl string, imageUrls map<string,string>, stats map<string,string>,
  players array<struct<id string, name string, known string, firstName string,
    lastName string, position string, positionName string, positionId string,
    imageUrl string, stats map<string,string>>>>"""

_URC_MATCH_FIELDS = f"""id string, season string, date string, round string, status string,
  venue struct<name string>, homeTeam {_URC_SIDE}, awayTeam {_URC_SIDE}"""

# A urc document may or may not wrap the match in a ``data`` envelope.
URC_MATCH = f"data struct<{_URC_MATCH_FIELDS}>, {_URC_MATCH_FIELDS}"

_SAGE_TEAM = "struct<guid string, name string, shortName string>"

SAGE_TEAM_STATS = f"""
data struct<teams struct<teamA {_SAGE_TEAM}, teamB {_SAGE_TEAM}>,
  extra struct<teamA map<string,string>, teamB map<string,string>>>
"""

_SAGE_PLAYER = """struct<position string,
  player struct<guid string, firstName string, lastName string>,
  stats array<struct<label string, value string>>>"""

SAGE_PLAYER_STATS = f"""
data struct<season struct<guid string>,
  playerStats struct<playerStatistics struct<teamA array<{_SAGE_PLAYER}>,
    teamB array<{_SAGE_PLAYER}>>>>
"""

PULSE_MATCH = """
round string,
match struct<matchId string,
  venue struct<name string, city string, country string>,
  teams array<struct<id string, name string, abbreviation string>>,
  events array<struct<altId string, start struct<millis string>>>>,
teamStats array<struct<stats map<string,string>,
  playerStats array<struct<number string, positionLabel string,
    stats map<string,string>,
    player struct<id string, nickname string, gender string, height string,
      weight string, isReplacement string, dob struct<label string>,
      name struct<first struct<official string, known string>,
        last struct<known string>>>>>>>
"""

DIRECTORY_RESPONSE = """
data struct<id string, name string, slug string, shortName string, gender string,
  sport struct<id string, name string, slug string>,
  category struct<id string, name string, slug string,
    sport struct<id string, name string, slug string>>,
  country struct<alpha2 string, name string>>
"""

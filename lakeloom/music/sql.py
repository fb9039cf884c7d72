"""Reference music queries in DuckDB SQL, used by the tests to verify the Spark results."""

_AGE_GROUP = """
CASE WHEN user_age BETWEEN 1 AND 25 THEN '18-25' WHEN user_age BETWEEN 26 AND 35 THEN '26-35'
     WHEN user_age BETWEEN 36 AND 45 THEN '36-45' WHEN user_age BETWEEN 46 AND 55 THEN '46-55'
     WHEN user_age BETWEEN 56 AND 65 THEN '56-65' WHEN user_age BETWEEN 66 AND 100 THEN '66+' END
"""

GENRE_LEVEL_KPIS = """
WITH listens AS (
    SELECT listen_time::DATE AS listen_date, track_id, track_genre, duration_ms,
           count(*) OVER (PARTITION BY listen_time::DATE) AS of_day,
           count(*) OVER (PARTITION BY listen_time::DATE, track_genre, track_id) AS of_track
    FROM song_plays LEFT JOIN songs USING (track_id)
    WHERE listen_time IS NOT NULL
)
SELECT listen_date, track_genre, count(*) AS listen_count,
       count(*) / any_value(of_day) AS popularity_index,
       avg(duration_ms) / 1000 AS average_duration,
       first(track_id ORDER BY of_track DESC, track_id) AS most_popular_track_id
FROM listens WHERE track_genre IS NOT NULL GROUP BY ALL
"""

HOURLY_KPIS = f"""
WITH listens AS (
    SELECT listen_time::DATE AS listen_date, hour(listen_time)::INT AS listen_hour,
           listen_time, user_id, track_id, artists, {_AGE_GROUP} AS age_group
    FROM song_plays JOIN songs USING (track_id) JOIN app_users USING (user_id)
    WHERE listen_time IS NOT NULL
), counted AS (
    SELECT *, count(artists) OVER (PARTITION BY listen_date, listen_hour, artists) AS of_artist,
           count(age_group) OVER (PARTITION BY listen_date, listen_hour, age_group) AS of_age
    FROM listens
)
SELECT listen_date, listen_hour, count(DISTINCT user_id) AS unique_listeners,
       nullif(max(of_artist), 0) AS listen_counts,
       first(artists ORDER BY of_artist DESC, artists) AS top_artist,
       count(DISTINCT (user_id, listen_time)) / count(DISTINCT user_id) AS avg_sessions_per_user,
       count(DISTINCT track_id) / count(*) AS diversity_index,
       first(age_group ORDER BY of_age DESC, age_group) AS most_engaged_age_group
FROM counted GROUP BY ALL
"""

LISTENS_BY_AGE_GROUP = f"""
SELECT *, listens / sum(listens) OVER (PARTITION BY listen_date) AS listen_share
FROM (
    SELECT listen_time::DATE AS listen_date, {_AGE_GROUP} AS age_group,
           count(*) AS listens, count(DISTINCT user_id) AS listeners
    FROM song_plays JOIN app_users USING (user_id) WHERE listen_time IS NOT NULL GROUP BY ALL
)
"""

# The EXACT_* queries compute exact distinct listener counts, which the Spark code approximates.
EXACT_TRACK_DAILY_KPIS = """
SELECT track_id, listen_time::DATE AS report_date, count(*) AS total_listens,
       count(DISTINCT user_id) AS unique_users,
       sum(floor(epoch(listen_time))::BIGINT)::BIGINT AS total_listening_time,
       avg(floor(epoch(listen_time))) AS avg_listening_time_per_user
FROM song_plays WHERE track_id IS NOT NULL GROUP BY ALL
"""

_RANKED_GENRE_SONGS = f"""
SELECT *, rank() OVER (PARTITION BY report_date, track_genre ORDER BY total_listens DESC) AS place
FROM ({EXACT_TRACK_DAILY_KPIS}) JOIN songs USING (track_id) QUALIFY place <= 3
"""

TOP_SONGS_PER_GENRE = f"""
SELECT report_date, id AS song_id, track_id, track_name, artists, track_genre, total_listens,
       place::INT AS rank
FROM ({_RANKED_GENRE_SONGS})
"""

EXACT_SONG_KPIS = f"""
SELECT report_date, track_id, track_name, artists, track_genre, total_listens, unique_users,
       total_listening_time, avg_listening_time_per_user
FROM ({_RANKED_GENRE_SONGS})
QUALIFY rank() OVER (PARTITION BY report_date ORDER BY total_listens DESC) <= 5
"""

EXACT_TRACK_LEVEL_REPORTS = f"""
SELECT DISTINCT track_id, report_date, total_listens, unique_users, total_listening_time,
       avg_listening_time_per_user
FROM ({EXACT_SONG_KPIS}) WHERE report_date IS NOT NULL
"""

EXACT_GENRE_LISTENERS = """
SELECT listen_time::DATE AS listen_date, track_genre, count(*) AS listen_count,
       count(DISTINCT user_id) AS unique_listeners
FROM song_plays JOIN songs USING (track_id)
WHERE listen_time IS NOT NULL AND track_genre IS NOT NULL GROUP BY ALL
"""

TOP_GENRES = f"""
SELECT listen_date AS report_date, track_genre, listen_count AS total_listens,
       (rank() OVER (PARTITION BY listen_date ORDER BY listen_count DESC))::INT AS genre_rank
FROM ({EXACT_GENRE_LISTENERS}) QUALIFY genre_rank <= 5
"""

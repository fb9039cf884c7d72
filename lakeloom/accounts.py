"""User accounts dataset shared by the music and vehicle rental jobs."""

from lakeloom.sources.datasets import Dataset

USERS = Dataset(
    "app_users",
    "user_id bigint, user_name string, user_age int, user_country string, created_at timestamp",
)

"""The sign-off and task reports, and the jobs that read or maintain them."""

"""Issue tracker values with special meaning in the allocation methods."""

# Category of the projects that hold a tribe's shared team work.
TEAM_CATEGORY = "Board"

# Key of the IT operations project.
OPERATIONS_PROJECT = "OPS"

# Issue types for support work.
L1_SUPPORT = "Operation & L1 Support"
L2_SUPPORT = "Second Level Support (L2)"
USER_SUPPORT = "User Support"

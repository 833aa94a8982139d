"""Column expressions: finite values, histogram axes, vectors and event kinematics."""

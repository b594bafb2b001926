from hypothesis import settings

# Disable deadlines: a kernel's first call loads libraries, so per-example timings are unreliable.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")

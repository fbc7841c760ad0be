"""DataFrame transformations for analysing teachers, students, schools and EU funding."""

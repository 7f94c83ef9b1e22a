"""Entity resolution jobs that match people, households and farms recorded under different keys."""

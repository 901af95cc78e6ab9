"""End-to-end jobs. Each takes a session and the folder of input tables and
returns the job's result as a DataFrame; jobs that maintain stored tables also
take the folder to keep them in."""

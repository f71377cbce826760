from rentyield.cli import discover_jobs, main
from rentyield.llm import jobs

main(offered=discover_jobs([jobs]))
